WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT p.manager, count(DISTINCT t.owner_id) AS reps, count(*) AS tasks,
       count(*) FILTER (WHERE t.contact_flag = true) AS contacts,
       count(*) FILTER (WHERE t.call_attempt_flag = true) AS attempts,
       sum(t.call_minutes) AS talk_minutes
FROM t JOIN personnel p ON p.user_id = t.owner_id
WHERE p.manager IS NOT NULL
GROUP BY p.manager

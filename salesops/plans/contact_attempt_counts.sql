WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT owner_id, count(task_id) AS tasks,
       CAST(sum(CASE WHEN contact_flag = true THEN 1 END) AS BIGINT) AS contact_count,
       CAST(sum(CASE WHEN call_attempt_flag = true THEN 1 END) AS BIGINT) AS attempt_count
FROM t GROUP BY owner_id

WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT l.id, l.owner_id, l.created_date,
       (SELECT count(*) FROM t WHERE t.who_id = l.id AND t.call_attempt_flag = true) AS attempts
FROM leads l
WHERE l.created_date <= TIMESTAMP '2021-03-31 12:00:00' - INTERVAL 72 HOUR
  AND l.first_contact_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.who_id = l.id AND t.contact_flag = true)

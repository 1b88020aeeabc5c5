WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT task_id, CASE WHEN activity_timestamp >= TIMESTAMP '2021-01-18 00:00:00' THEN true END AS pool_rolled_out
FROM t

WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT owner_id, count(*) AS total_tasks
FROM t WHERE owner_id IS NOT NULL
GROUP BY owner_id

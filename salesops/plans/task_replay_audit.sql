WITH c AS (SELECT task_id, count(*) AS copies FROM tasks GROUP BY task_id HAVING count(*) > 1),
v AS (SELECT task_id, count(*) AS variants FROM (SELECT DISTINCT * FROM tasks) GROUP BY task_id)
SELECT c.task_id, c.copies, v.variants = 1 AS identical
FROM c JOIN v ON c.task_id = v.task_id

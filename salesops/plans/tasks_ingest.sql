WITH d AS (SELECT DISTINCT * FROM tasks),
ok AS (SELECT task_id FROM d GROUP BY task_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN ok ON d.task_id = ok.task_id

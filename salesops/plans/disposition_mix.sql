WITH t AS (SELECT DISTINCT * FROM tasks)
, g AS (SELECT owner_id, call_disposition, count(*) AS tasks FROM t GROUP BY ALL)
SELECT owner_id, call_disposition, tasks,
       tasks / sum(tasks) OVER (PARTITION BY owner_id) AS share
FROM g

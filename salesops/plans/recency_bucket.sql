WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.task_id,
       CAST(CASE WHEN t.activity_timestamp >= TIMESTAMP '2021-03-31 12:00:00' - INTERVAL 2 DAY THEN 2
                 WHEN t.activity_timestamp >= TIMESTAMP '2021-03-31 12:00:00' - INTERVAL 7 DAY THEN 7
                 WHEN t.activity_timestamp >= TIMESTAMP '2021-03-31 12:00:00' - INTERVAL 15 DAY THEN 15
                 WHEN t.activity_timestamp >= TIMESTAMP '2021-03-31 12:00:00' - INTERVAL 30 DAY THEN 30
                 ELSE 31 END AS BIGINT) AS task_age
FROM t

WITH t AS (SELECT DISTINCT * FROM tasks)
, quota AS (
    SELECT task_id, owner_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS task_month,
           CAST(row_number() OVER (PARTITION BY owner_id, date_trunc('month', activity_timestamp)
                                   ORDER BY activity_timestamp, task_id) AS BIGINT) AS task_count
    FROM t
    WHERE contact_flag = true AND activity_timestamp >= TIMESTAMP '2021-01-18 00:00:00'
)
SELECT task_id, owner_id, task_month, task_count FROM quota

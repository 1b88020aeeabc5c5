WITH t AS (SELECT DISTINCT * FROM tasks)
, quota AS (
    SELECT task_id, owner_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS task_month,
           CAST(row_number() OVER (PARTITION BY owner_id, date_trunc('month', activity_timestamp)
                                   ORDER BY activity_timestamp, task_id) AS BIGINT) AS task_count
    FROM t
    WHERE contact_flag = true AND activity_timestamp >= TIMESTAMP '2021-01-18 00:00:00'
), m AS (
    SELECT owner_id, task_month, task_count,
           CAST(CASE WHEN task_month >= DATE '2021-02-01' THEN 600
                     WHEN task_month >= DATE '2021-01-01' THEN 300 END AS BIGINT) AS quota
    FROM quota
)
SELECT owner_id, task_month, count(*) AS contacts, max(quota) AS quota,
       count(*) FILTER (WHERE task_count < quota) AS under_quota,
       count(*) FILTER (WHERE task_count >= quota) AS passed,
       count(*) >= max(quota) AS attained
FROM m GROUP BY owner_id, task_month

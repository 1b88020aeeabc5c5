WITH t AS (SELECT DISTINCT * FROM tasks)
, h AS (
    SELECT CAST(hour(activity_timestamp) AS INTEGER) AS hour,
           count(*) FILTER (WHERE call_attempt_flag = true) AS attempts,
           count(*) FILTER (WHERE contact_flag = true) AS contacts
    FROM t WHERE activity_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT hour, attempts, contacts, CASE WHEN attempts > 0 THEN contacts / attempts END AS contact_rate
FROM h

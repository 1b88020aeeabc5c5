WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS arrived,
       count(*) FILTER (WHERE loaded_at > activity_timestamp + INTERVAL 48 HOUR) AS late,
       max(CASE WHEN loaded_at > activity_timestamp + INTERVAL 48 HOUR THEN date_diff('microsecond', activity_timestamp, loaded_at) / 3600000000.0 END) AS max_delay_hours
FROM t
WHERE activity_timestamp IS NOT NULL AND loaded_at IS NOT NULL
GROUP BY 1

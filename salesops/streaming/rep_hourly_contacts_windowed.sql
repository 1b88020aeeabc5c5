WITH t AS (
  SELECT DISTINCT task_id, owner_id, activity_timestamp, contact_flag
  FROM tasks
  WHERE activity_timestamp IS NOT NULL AND loaded_at <= activity_timestamp + INTERVAL 48 HOUR)
SELECT owner_id, date_trunc('hour', activity_timestamp) AS window_start, count(*) AS tasks,
       count(*) FILTER (WHERE contact_flag) AS contacts
FROM t GROUP BY 1, 2

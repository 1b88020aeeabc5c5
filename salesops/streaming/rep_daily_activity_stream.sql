WITH t AS (
  SELECT DISTINCT task_id, owner_id, activity_timestamp, contact_flag, call_attempt_flag, call_minutes
  FROM tasks WHERE activity_timestamp IS NOT NULL)
SELECT owner_id, CAST(activity_timestamp AS DATE) AS activity_day, count(*) AS tasks,
       count(*) FILTER (WHERE contact_flag) AS contacts,
       count(*) FILTER (WHERE call_attempt_flag) AS attempts,
       coalesce(sum(call_minutes), 0.0) AS talk_minutes
FROM t GROUP BY 1, 2

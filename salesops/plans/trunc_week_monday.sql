SELECT task_id, CAST(date_trunc('week', activity_timestamp) AS DATE) AS activity_week FROM (SELECT DISTINCT task_id, activity_timestamp FROM tasks)

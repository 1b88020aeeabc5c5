SELECT task_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS activity_month FROM (SELECT DISTINCT task_id, activity_timestamp FROM tasks)

SELECT task_id, row_number() OVER (PARTITION BY owner_id, date_trunc('month', activity_timestamp)
  ORDER BY activity_timestamp NULLS FIRST, task_id) AS task_number FROM (SELECT DISTINCT task_id, owner_id, activity_timestamp FROM tasks)

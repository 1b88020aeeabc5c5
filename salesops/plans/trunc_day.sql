SELECT task_id, CAST(activity_timestamp AS DATE) AS activity_day FROM (SELECT DISTINCT task_id, activity_timestamp FROM tasks)

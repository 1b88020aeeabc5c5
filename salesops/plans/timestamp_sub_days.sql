SELECT task_id, activity_timestamp - INTERVAL 2 DAY AS two_days_before FROM (SELECT DISTINCT task_id, activity_timestamp FROM tasks)

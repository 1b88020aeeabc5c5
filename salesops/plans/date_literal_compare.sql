SELECT task_id, activity_date >= CAST('2021-01-18' AS DATE) AS after_rollout FROM (SELECT DISTINCT task_id, activity_date FROM tasks)

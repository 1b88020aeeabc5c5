SELECT task_id, datediff('day', CAST(activity_timestamp AS DATE), DATE '2021-03-31') AS age_days,
  activity_timestamp >= TIMESTAMP '2021-03-31 12:00:00' - INTERVAL 7 DAY AS last_seven_days FROM (SELECT DISTINCT task_id, activity_timestamp FROM tasks)

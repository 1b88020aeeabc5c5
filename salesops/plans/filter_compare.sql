SELECT task_id, owner_id, call_minutes FROM (SELECT DISTINCT task_id, owner_id, activity_timestamp, call_minutes FROM tasks)
WHERE activity_timestamp >= TIMESTAMP '2021-01-18 00:00:00' AND call_minutes > 0.116666

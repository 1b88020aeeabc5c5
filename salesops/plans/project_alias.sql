SELECT task_id, owner_id AS rep_id, call_minutes * 60 AS call_seconds FROM (SELECT DISTINCT task_id, owner_id, call_minutes FROM tasks)

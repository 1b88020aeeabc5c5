SELECT owner_id, sum(call_minutes) AS call_minutes FROM (SELECT DISTINCT task_id, owner_id, call_minutes FROM tasks) GROUP BY 1

SELECT owner_id, call_disposition, count(*) AS tasks FROM (SELECT DISTINCT task_id, owner_id, call_disposition FROM tasks) GROUP BY 1, 2

SELECT owner_id, count(*) AS tasks, count(who_id) AS tasks_with_lead FROM (SELECT DISTINCT task_id, owner_id, who_id FROM tasks) GROUP BY 1

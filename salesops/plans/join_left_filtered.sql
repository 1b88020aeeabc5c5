SELECT t.task_id, t.owner_id, p.manager FROM (SELECT DISTINCT task_id, owner_id FROM tasks) t
LEFT JOIN personnel p ON p.user_id = t.owner_id WHERE p.manager IS NOT NULL

SELECT l.id, t.task_id FROM leads l LEFT JOIN (SELECT DISTINCT task_id, who_id FROM tasks) t ON l.id = t.who_id

SELECT t.task_id, p.sales_rep, l.submarket_c FROM (SELECT DISTINCT task_id, owner_id, who_id FROM tasks) t
LEFT JOIN personnel p ON p.user_id = t.owner_id LEFT JOIN leads l ON l.id = t.who_id

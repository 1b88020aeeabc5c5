SELECT owner_id, sum(CASE WHEN contact_flag THEN 1 END) AS contacts FROM (SELECT DISTINCT task_id, owner_id, contact_flag FROM tasks) GROUP BY 1

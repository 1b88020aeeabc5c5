SELECT owner_id, count(DISTINCT CASE WHEN contact_flag THEN who_id END) AS leads_reached
FROM (SELECT DISTINCT task_id, owner_id, who_id, contact_flag FROM tasks) GROUP BY 1

SELECT owner_id, max(CASE WHEN contact_flag THEN true END) AS any_contact FROM (SELECT DISTINCT task_id, owner_id, contact_flag FROM tasks) GROUP BY 1

SELECT owner_id, max(CASE WHEN contact_flag THEN activity_date END) AS latest_contact_day
FROM (SELECT DISTINCT task_id, owner_id, activity_date, contact_flag FROM tasks) GROUP BY 1

SELECT owner_id, count(*) AS tasks, sum(CASE WHEN contact_flag THEN 1 END) AS contacts
FROM (SELECT DISTINCT task_id, owner_id, contact_flag FROM tasks) GROUP BY 1
ORDER BY contacts DESC NULLS LAST, tasks DESC NULLS LAST, owner_id ASC NULLS FIRST

SELECT owner_id, count(DISTINCT who_id) AS leads FROM (SELECT DISTINCT task_id, owner_id, who_id FROM tasks) GROUP BY 1

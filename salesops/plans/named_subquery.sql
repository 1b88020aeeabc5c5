WITH contacts AS (SELECT DISTINCT task_id, owner_id, contact_flag FROM tasks WHERE contact_flag),
per_rep AS (SELECT owner_id, count(*) AS contacts FROM contacts GROUP BY owner_id)
SELECT owner_id, contacts, contacts / (SELECT count(*) FROM contacts) AS share FROM per_rep

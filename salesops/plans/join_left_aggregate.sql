WITH t AS (SELECT DISTINCT task_id, owner_id FROM tasks), n AS (SELECT owner_id, count(*) AS owner_tasks FROM t GROUP BY owner_id)
SELECT t.task_id, t.owner_id, n.owner_tasks FROM t LEFT JOIN n ON t.owner_id IS NOT DISTINCT FROM n.owner_id

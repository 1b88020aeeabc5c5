WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.task_id, CASE WHEN l.experiment_tag_c IN ('pool_dial_pilot_2020q4', 'standard_pool') THEN true END AS pooled_task
FROM t LEFT JOIN leads l ON l.id = t.who_id

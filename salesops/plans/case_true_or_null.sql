SELECT task_id, CASE WHEN experiment_tag_c IN ('pool_dial_pilot_2020q4', 'standard_pool') THEN true END AS pooled
FROM (SELECT DISTINCT task_id, experiment_tag_c FROM tasks)

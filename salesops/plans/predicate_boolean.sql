SELECT task_id, contact_flag, contact_flag = true AS equals_true, contact_flag IS TRUE AS is_true FROM (SELECT DISTINCT task_id, contact_flag FROM tasks)

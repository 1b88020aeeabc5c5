WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.task_id, l.id,
       CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) <= l.criminal_bgc_passed_date_time_c THEN true END AS contacted_before_BGC,
       CASE WHEN t.contact_flag AND t.activity_date <= l.orientation_date_c THEN true END AS contacted_before_ori,
       CASE WHEN t.contact_flag AND t.activity_date <= l.first_delivery_date_c THEN true END AS contacted_before_fd
FROM t JOIN leads l ON t.who_id = l.id

WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.task_id, l.id,
       CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) <= l.criminal_bgc_passed_date_time_c AND t.activity_date > l.application_date_c THEN true END AS contacted_during_application,
       CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) > l.criminal_bgc_passed_date_time_c AND t.activity_date <= l.orientation_date_c THEN true END AS contacted_during_BGC,
       CASE WHEN t.contact_flag AND t.activity_date > l.orientation_date_c AND t.activity_date <= l.first_delivery_date_c THEN true END AS contacted_during_ori,
       CASE WHEN t.contact_flag AND t.activity_date > l.first_delivery_date_c THEN true END AS contacted_during_FD
FROM t JOIN leads l ON t.who_id = l.id

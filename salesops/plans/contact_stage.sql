WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.task_id, l.id,
       CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) <= l.criminal_bgc_passed_date_time_c THEN 'Application'
            WHEN t.contact_flag AND t.activity_date <= l.orientation_date_c THEN 'BGC'
            WHEN t.contact_flag AND t.activity_date <= l.first_delivery_date_c THEN 'Orientation'
            WHEN t.contact_flag AND t.activity_date > l.first_delivery_date_c THEN 'FD' END AS contact_stage
FROM t JOIN leads l ON t.who_id = l.id

WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT l.id, count(*) AS lead_count,
       max(CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) <= l.criminal_bgc_passed_date_time_c AND t.activity_date > l.application_date_c THEN true END) AS contacted_during_application,
       max(CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) > l.criminal_bgc_passed_date_time_c AND t.activity_date <= l.orientation_date_c THEN true END) AS contacted_during_BGC,
       max(CASE WHEN t.contact_flag AND t.activity_date > l.orientation_date_c AND t.activity_date <= l.first_delivery_date_c THEN true END) AS contacted_during_ori,
       max(CASE WHEN t.contact_flag AND t.activity_date > l.first_delivery_date_c THEN true END) AS contacted_during_FD,
       max(CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) <= l.criminal_bgc_passed_date_time_c THEN true END) AS contacted_before_BGC,
       max(CASE WHEN t.contact_flag AND t.activity_date <= l.orientation_date_c THEN true END) AS contacted_before_ori,
       max(CASE WHEN t.contact_flag AND t.activity_date <= l.first_delivery_date_c THEN true END) AS contacted_before_fd
FROM leads l LEFT JOIN t ON t.who_id = l.id
GROUP BY l.id

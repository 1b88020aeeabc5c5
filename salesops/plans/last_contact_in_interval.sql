WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT l.id,
       max(CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) BETWEEN CAST(l.application_date_c AS TIMESTAMP) AND l.criminal_bgc_passed_date_time_c THEN t.activity_date END) AS c_flag_app_BGC,
       max(CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) BETWEEN l.criminal_bgc_passed_date_time_c AND CAST(l.orientation_date_c AS TIMESTAMP) THEN t.activity_date END) AS c_flag_BGC_ori,
       max(CASE WHEN t.contact_flag AND CAST(t.activity_date AS TIMESTAMP) BETWEEN CAST(l.orientation_date_c AS TIMESTAMP) AND CAST(l.first_delivery_date_c AS TIMESTAMP) THEN t.activity_date END) AS c_flag_ori_fd
FROM leads l LEFT JOIN t ON t.who_id = l.id
GROUP BY l.id

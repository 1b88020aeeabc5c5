SELECT id,
       CAST(created_date AS DATE) AS created_date,
       CAST(date_trunc('week', CAST(created_date AS DATE)) AS DATE) AS created_week,
       CAST(date_trunc('week', application_date_c) AS DATE) AS app_week,
       CAST(criminal_bgc_start_date_time_c AS DATE) AS start,
       CAST(criminal_bgc_passed_date_time_c AS DATE) AS pass
FROM leads

SELECT CAST(date_trunc('week', CAST(created_date AS DATE)) AS DATE) AS created_week,
       count(*) AS leads,
       count(application_date_c) AS applied,
       count(criminal_bgc_start_date_time_c) AS bgc_started,
       count(criminal_bgc_passed_date_time_c) AS bgc_passed,
       count(orientation_date_c) AS oriented,
       count(activation_date_c) AS activated,
       count(first_delivery_date_c) AS delivered,
       count(first_delivery_date_c) / count(*) AS fd_rate
FROM leads GROUP BY 1

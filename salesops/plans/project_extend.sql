SELECT *, CAST(created_date AS DATE) AS created_day,
       datediff('day', CAST(created_date AS DATE), application_date_c) AS days_to_application FROM leads

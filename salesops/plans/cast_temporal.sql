SELECT id, CAST(application_date_c AS TIMESTAMP) AS application_at, CAST(created_date AS DATE) AS created_day FROM leads

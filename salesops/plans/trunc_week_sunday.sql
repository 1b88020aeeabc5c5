SELECT id, CAST(created_date AS DATE) - CAST(dayofweek(created_date) AS INTEGER) AS created_sunday_week FROM leads

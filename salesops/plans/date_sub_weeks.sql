SELECT id, CAST(created_date AS DATE) - 70 AS ten_weeks_before FROM leads

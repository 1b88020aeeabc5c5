SELECT id, datediff('day', CAST(created_date AS DATE), orientation_date_c) AS days_to_orientation FROM leads

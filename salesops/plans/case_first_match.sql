SELECT id, CASE WHEN application_date_c IS NULL THEN 'not applied'
  WHEN datediff('day', CAST(created_date AS DATE), application_date_c) <= 0 THEN 'same day'
  WHEN datediff('day', CAST(created_date AS DATE), application_date_c) <= 7 THEN 'first week'
  ELSE 'later' END AS application_band FROM leads

SELECT id, application_date_c FROM leads WHERE application_date_c IS NOT NULL AND first_delivery_date_c IS NULL

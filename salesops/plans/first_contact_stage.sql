SELECT id,
       CASE WHEN first_contact_date >= first_delivery_date_c THEN 'FD'
            WHEN first_contact_date >= orientation_date_c THEN 'Orientation'
            WHEN first_contact_date >= CAST(criminal_bgc_passed_date_time_c AS DATE) THEN 'BGC'
            WHEN first_contact_date >= application_date_c THEN 'Application'
            WHEN first_contact_date IS NULL THEN 'Not Contacted'
            ELSE 'error' END AS first_contacted_stage
FROM leads

SELECT id,
       CASE WHEN first_delivery_date_c <= CAST(created_date AS DATE) THEN 'FD'
            WHEN orientation_date_c <= CAST(created_date AS DATE) THEN 'Orientation'
            WHEN activation_date_c <= CAST(created_date AS DATE) THEN 'Activated'
            WHEN CAST(criminal_bgc_passed_date_time_c AS DATE) <= CAST(created_date AS DATE) THEN 'BGC_Pass'
            WHEN CAST(criminal_bgc_start_date_time_c AS DATE) <= CAST(created_date AS DATE) THEN 'BGC_Start'
            WHEN application_date_c <= CAST(created_date AS DATE) THEN 'Application'
            ELSE 'error' END AS stage_when_recieved
FROM leads

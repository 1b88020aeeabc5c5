SELECT id,
       CASE WHEN holdout_group = 'Control' THEN 'Control'
            WHEN first_delivery_date_c IS NOT NULL THEN 'FD'
            WHEN activation_date_c IS NOT NULL THEN 'Activated'
            WHEN orientation_date_c IS NOT NULL THEN 'Oriented'
            WHEN criminal_bgc_passed_date_time_c IS NOT NULL THEN 'BGC_Pass'
            WHEN criminal_bgc_start_date_time_c IS NOT NULL THEN 'BGC_Start'
            WHEN application_date_c IS NOT NULL THEN 'Applied'
            ELSE 'else' END AS stage_in_funnel
FROM leads

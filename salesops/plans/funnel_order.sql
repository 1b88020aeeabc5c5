SELECT id,
       CAST(CASE WHEN holdout_group = 'Control' THEN 0
                 WHEN first_delivery_date_c IS NOT NULL THEN 6
                 WHEN activation_date_c IS NOT NULL THEN 5
                 WHEN orientation_date_c IS NOT NULL THEN 4
                 WHEN criminal_bgc_passed_date_time_c IS NOT NULL THEN 3
                 WHEN criminal_bgc_start_date_time_c IS NOT NULL THEN 2
                 WHEN application_date_c IS NOT NULL THEN 1 END AS INTEGER) AS funnel_order
FROM leads

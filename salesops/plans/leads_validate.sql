SELECT id, 'created_missing' AS rule FROM leads WHERE created_date IS NULL
UNION ALL
SELECT id, 'applied_before_created' AS rule FROM leads WHERE application_date_c < CAST(created_date AS DATE)
UNION ALL
SELECT id, 'bgc_pass_before_start' AS rule FROM leads WHERE criminal_bgc_passed_date_time_c < criminal_bgc_start_date_time_c
UNION ALL
SELECT id, 'activated_before_oriented' AS rule FROM leads WHERE activation_date_c < orientation_date_c
UNION ALL
SELECT id, 'delivery_before_activation' AS rule FROM leads WHERE first_delivery_date_c < activation_date_c
UNION ALL
SELECT id, 'milestone_gap' AS rule FROM leads WHERE (application_date_c IS NULL AND (criminal_bgc_start_date_time_c IS NOT NULL OR criminal_bgc_passed_date_time_c IS NOT NULL OR orientation_date_c IS NOT NULL OR activation_date_c IS NOT NULL OR first_delivery_date_c IS NOT NULL)) OR (criminal_bgc_start_date_time_c IS NULL AND (criminal_bgc_passed_date_time_c IS NOT NULL OR orientation_date_c IS NOT NULL OR activation_date_c IS NOT NULL OR first_delivery_date_c IS NOT NULL)) OR (criminal_bgc_passed_date_time_c IS NULL AND (orientation_date_c IS NOT NULL OR activation_date_c IS NOT NULL OR first_delivery_date_c IS NOT NULL)) OR (orientation_date_c IS NULL AND (activation_date_c IS NOT NULL OR first_delivery_date_c IS NOT NULL)) OR (activation_date_c IS NULL AND (first_delivery_date_c IS NOT NULL))
UNION ALL
SELECT id, 'tier_not_integer' AS rule FROM leads WHERE lead_tier_c IS NOT NULL AND NOT regexp_full_match(trim(lead_tier_c), '[+-]?[0-9]+')

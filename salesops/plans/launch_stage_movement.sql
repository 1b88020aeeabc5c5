WITH cohort AS (
  SELECT * FROM leads
  WHERE holdout_group = 'Treatment' AND submarket_c IN (SELECT submarket_c FROM markets WHERE launch_phase = 'prelaunch')),
weeks AS (
  SELECT c.*, unnest(generate_series(date_trunc('week', created_date), TIMESTAMP '2021-03-22', INTERVAL 7 DAY))::DATE AS week
  FROM cohort c WHERE date_trunc('week', created_date) <= TIMESTAMP '2021-03-22'),
ends AS (SELECT *, week + 6 AS now, week - 1 AS before FROM weeks),
stages AS (
  SELECT submarket_c, week,
    CASE WHEN created_date::DATE >= week THEN 'new'
         WHEN first_delivery_date_c <= before THEN 'FD' WHEN activation_date_c <= before THEN 'Activated'
         WHEN orientation_date_c <= before THEN 'Oriented' WHEN criminal_bgc_passed_date_time_c::DATE <= before THEN 'BGC_Pass'
         WHEN criminal_bgc_start_date_time_c::DATE <= before THEN 'BGC_Start' WHEN application_date_c <= before THEN 'Applied'
         ELSE 'else' END AS from_stage,
    CASE WHEN first_delivery_date_c <= now THEN 'FD' WHEN activation_date_c <= now THEN 'Activated'
         WHEN orientation_date_c <= now THEN 'Oriented' WHEN criminal_bgc_passed_date_time_c::DATE <= now THEN 'BGC_Pass'
         WHEN criminal_bgc_start_date_time_c::DATE <= now THEN 'BGC_Start' WHEN application_date_c <= now THEN 'Applied'
         ELSE 'else' END AS to_stage
  FROM ends)
SELECT submarket_c, week, from_stage, to_stage, count(*) AS leads FROM stages GROUP BY ALL

WITH t AS (SELECT DISTINCT * FROM tasks)
, l AS (
    SELECT * FROM leads
    WHERE holdout_group = 'Treatment' AND submarket_c IN (SELECT submarket_c FROM markets WHERE launch_phase = 'prelaunch')
      AND CAST(date_trunc('week', CAST(created_date AS DATE)) AS DATE) >= DATE '2021-03-31' - CAST(dayofweek(DATE '2021-03-31') AS INTEGER) - 70
), p AS (
    SELECT l.*, t.task_id, t.activity_date, t.contact_flag,
           CASE WHEN first_delivery_date_c <= CAST(created_date AS DATE) THEN 'FD'
                WHEN orientation_date_c <= CAST(created_date AS DATE) THEN 'Orientation'
                WHEN activation_date_c <= CAST(created_date AS DATE) THEN 'Activated'
                WHEN CAST(criminal_bgc_passed_date_time_c AS DATE) <= CAST(created_date AS DATE) THEN 'BGC_Pass'
                WHEN CAST(criminal_bgc_start_date_time_c AS DATE) <= CAST(created_date AS DATE) THEN 'BGC_Start'
                WHEN application_date_c <= CAST(created_date AS DATE) THEN 'Application'
                ELSE 'error' END AS stage_when_recieved,
           CASE WHEN holdout_group = 'Control' THEN 'Control'
                WHEN first_delivery_date_c IS NOT NULL THEN 'FD'
                WHEN activation_date_c IS NOT NULL THEN 'Activated'
                WHEN orientation_date_c IS NOT NULL THEN 'Oriented'
                WHEN criminal_bgc_passed_date_time_c IS NOT NULL THEN 'BGC_Pass'
                WHEN criminal_bgc_start_date_time_c IS NOT NULL THEN 'BGC_Start'
                WHEN application_date_c IS NOT NULL THEN 'Applied'
                ELSE 'else' END AS stage_in_funnel,
           CASE WHEN first_contact_date >= first_delivery_date_c THEN 'FD'
                WHEN first_contact_date >= orientation_date_c THEN 'Orientation'
                WHEN first_contact_date >= CAST(criminal_bgc_passed_date_time_c AS DATE) THEN 'BGC'
                WHEN first_contact_date >= application_date_c THEN 'Application'
                WHEN first_contact_date IS NULL THEN 'Not Contacted'
                ELSE 'error' END AS first_contacted_stage,
           CAST(created_date AS DATE) AS created_day,
           CAST(date_trunc('week', CAST(created_date AS DATE)) AS DATE) AS created_week,
           CAST(date_diff('day', CAST(created_date AS DATE), first_outbound_contact_attempt_date) AS BIGINT) AS Days_until_attempt,
           CAST(date_diff('day', CAST(created_date AS DATE), first_contact_date) AS BIGINT) AS Days_until_contact,
           CAST(date_trunc('week', application_date_c) AS DATE) AS app_week,
           CAST(criminal_bgc_start_date_time_c AS DATE) AS start,
           CAST(date_diff('day', CAST(created_date AS DATE), CAST(criminal_bgc_passed_date_time_c AS DATE)) AS BIGINT) AS Day_between_Created_BGC_Pass,
           CAST(criminal_bgc_passed_date_time_c AS DATE) AS pass,
           CAST(date_diff('day', CAST(created_date AS DATE), orientation_date_c) AS BIGINT) AS Day_between_Created_Ori,
           CAST(date_diff('day', CAST(created_date AS DATE), first_delivery_date_c) AS BIGINT) AS Day_between_Created_Fd,
           CAST(date_diff('day', orientation_date_c, activation_date_c) AS BIGINT) AS Day_between_Ori_Activation
    FROM l LEFT JOIN t ON t.who_id = l.id
)
SELECT submarket_c, stage_when_recieved, stage_in_funnel, created_day AS created_date, created_week,
       Days_until_attempt, Days_until_contact, application_date_c AS Application_date_c, app_week,
       start, Day_between_Created_BGC_Pass, pass, Day_between_Created_Ori, orientation_date_c,
       Day_between_Created_Fd, activation_date_c, Day_between_Ori_Activation, first_delivery_date_c,
       first_outbound_contact_attempt_date, first_contact_date, lead_tier_c,
       max(CASE WHEN p.contact_flag AND CAST(p.activity_date AS TIMESTAMP) BETWEEN CAST(p.application_date_c AS TIMESTAMP) AND p.criminal_bgc_passed_date_time_c THEN p.activity_date END) AS c_flag_app_BGC,
       max(CASE WHEN p.contact_flag AND CAST(p.activity_date AS TIMESTAMP) BETWEEN p.criminal_bgc_passed_date_time_c AND CAST(p.orientation_date_c AS TIMESTAMP) THEN p.activity_date END) AS c_flag_BGC_ori,
       max(CASE WHEN p.contact_flag AND CAST(p.activity_date AS TIMESTAMP) BETWEEN CAST(p.orientation_date_c AS TIMESTAMP) AND CAST(p.first_delivery_date_c AS TIMESTAMP) THEN p.activity_date END) AS c_flag_ori_fd,
       count(*) AS lead_count,
       first_contacted_stage,
       max(CASE WHEN p.contact_flag AND CAST(p.activity_date AS TIMESTAMP) <= p.criminal_bgc_passed_date_time_c AND p.activity_date > p.application_date_c THEN true END) AS contacted_during_application,
       max(CASE WHEN p.contact_flag AND CAST(p.activity_date AS TIMESTAMP) > p.criminal_bgc_passed_date_time_c AND p.activity_date <= p.orientation_date_c THEN true END) AS contacted_during_BGC,
       max(CASE WHEN p.contact_flag AND p.activity_date > p.orientation_date_c AND p.activity_date <= p.first_delivery_date_c THEN true END) AS contacted_during_ori,
       max(CASE WHEN p.contact_flag AND p.activity_date > p.first_delivery_date_c THEN true END) AS contacted_during_FD,
       max(CASE WHEN p.contact_flag AND CAST(p.activity_date AS TIMESTAMP) <= p.criminal_bgc_passed_date_time_c THEN true END) AS contacted_before_BGC,
       max(CASE WHEN p.contact_flag AND p.activity_date <= p.orientation_date_c THEN true END) AS contacted_before_ori,
       max(CASE WHEN p.contact_flag AND p.activity_date <= p.first_delivery_date_c THEN true END) AS contacted_before_fd
FROM p
GROUP BY submarket_c, stage_when_recieved, stage_in_funnel, created_day, created_week,
         Days_until_attempt, Days_until_contact, application_date_c, app_week, start,
         Day_between_Created_BGC_Pass, pass, Day_between_Created_Ori, orientation_date_c,
         Day_between_Created_Fd, activation_date_c, Day_between_Ori_Activation,
         first_delivery_date_c, first_outbound_contact_attempt_date, first_contact_date,
         lead_tier_c, first_contacted_stage
ORDER BY created_date DESC NULLS LAST, Days_until_contact DESC NULLS LAST, submarket_c ASC NULLS FIRST

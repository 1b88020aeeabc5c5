WITH c AS (
    SELECT ch.*, l.last_modified_date AS lead_modified, l.id IS NOT NULL AS known,
           CASE WHEN ch.field IN ('application_date_c', 'orientation_date_c', 'activation_date_c', 'first_delivery_date_c', 'ownership_assigned_date_c', 'lead_received_date_c', 'first_outbound_contact_attempt_date', 'first_contact_date') THEN CAST(CASE WHEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(new_value AS DATE) WHEN regexp_full_match(new_value, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(new_value, 7, 4) || '-' || substr(new_value, 1, 2) || '-' || substr(new_value, 4, 2) AS DATE) END AS VARCHAR)
                WHEN ch.field IN ('criminal_bgc_start_date_time_c', 'criminal_bgc_passed_date_time_c', 'created_date') THEN CAST(CASE WHEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?') THEN TRY_CAST(replace(replace(new_value, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS VARCHAR)
                WHEN ch.field IN ('holdout_group', 'submarket_c', 'experiment_tag_c', 'lead_tier_c', 'lead_source', 'owner_id') THEN new_value END AS value
    FROM (SELECT DISTINCT * FROM lead_changes WHERE loaded_at <= TIMESTAMP '2021-03-31 12:00:00') ch LEFT JOIN leads l ON l.id = ch.lead_id
), s AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown_lead'
                   WHEN new_value IS NOT NULL AND value IS NULL THEN 'void'
                   WHEN changed_at <= lead_modified THEN 'stale'
                   ELSE 'usable' END AS status
    FROM c
), r AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id, field ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM s WHERE status = 'usable'
), w AS (
    SELECT lead_id, max(changed_at) AS latest,
           max(CASE WHEN field = 'holdout_group' THEN 1 END) AS has_holdout_group, max(CASE WHEN field = 'holdout_group' THEN value END) AS v_holdout_group,
           max(CASE WHEN field = 'submarket_c' THEN 1 END) AS has_submarket_c, max(CASE WHEN field = 'submarket_c' THEN value END) AS v_submarket_c,
           max(CASE WHEN field = 'experiment_tag_c' THEN 1 END) AS has_experiment_tag_c, max(CASE WHEN field = 'experiment_tag_c' THEN value END) AS v_experiment_tag_c,
           max(CASE WHEN field = 'lead_tier_c' THEN 1 END) AS has_lead_tier_c, max(CASE WHEN field = 'lead_tier_c' THEN value END) AS v_lead_tier_c,
           max(CASE WHEN field = 'lead_source' THEN 1 END) AS has_lead_source, max(CASE WHEN field = 'lead_source' THEN value END) AS v_lead_source,
           max(CASE WHEN field = 'owner_id' THEN 1 END) AS has_owner_id, max(CASE WHEN field = 'owner_id' THEN value END) AS v_owner_id,
           max(CASE WHEN field = 'created_date' THEN 1 END) AS has_created_date, max(CASE WHEN field = 'created_date' THEN value END) AS v_created_date,
           max(CASE WHEN field = 'application_date_c' THEN 1 END) AS has_application_date_c, max(CASE WHEN field = 'application_date_c' THEN value END) AS v_application_date_c,
           max(CASE WHEN field = 'criminal_bgc_start_date_time_c' THEN 1 END) AS has_criminal_bgc_start_date_time_c, max(CASE WHEN field = 'criminal_bgc_start_date_time_c' THEN value END) AS v_criminal_bgc_start_date_time_c,
           max(CASE WHEN field = 'criminal_bgc_passed_date_time_c' THEN 1 END) AS has_criminal_bgc_passed_date_time_c, max(CASE WHEN field = 'criminal_bgc_passed_date_time_c' THEN value END) AS v_criminal_bgc_passed_date_time_c,
           max(CASE WHEN field = 'orientation_date_c' THEN 1 END) AS has_orientation_date_c, max(CASE WHEN field = 'orientation_date_c' THEN value END) AS v_orientation_date_c,
           max(CASE WHEN field = 'activation_date_c' THEN 1 END) AS has_activation_date_c, max(CASE WHEN field = 'activation_date_c' THEN value END) AS v_activation_date_c,
           max(CASE WHEN field = 'first_delivery_date_c' THEN 1 END) AS has_first_delivery_date_c, max(CASE WHEN field = 'first_delivery_date_c' THEN value END) AS v_first_delivery_date_c,
           max(CASE WHEN field = 'ownership_assigned_date_c' THEN 1 END) AS has_ownership_assigned_date_c, max(CASE WHEN field = 'ownership_assigned_date_c' THEN value END) AS v_ownership_assigned_date_c,
           max(CASE WHEN field = 'lead_received_date_c' THEN 1 END) AS has_lead_received_date_c, max(CASE WHEN field = 'lead_received_date_c' THEN value END) AS v_lead_received_date_c,
           max(CASE WHEN field = 'first_outbound_contact_attempt_date' THEN 1 END) AS has_first_outbound_contact_attempt_date, max(CASE WHEN field = 'first_outbound_contact_attempt_date' THEN value END) AS v_first_outbound_contact_attempt_date,
           max(CASE WHEN field = 'first_contact_date' THEN 1 END) AS has_first_contact_date, max(CASE WHEN field = 'first_contact_date' THEN value END) AS v_first_contact_date
    FROM r WHERE rn = 1 GROUP BY lead_id
)
SELECT l.id,
       CASE WHEN w.has_holdout_group = 1 THEN CAST(w.v_holdout_group AS VARCHAR) ELSE l.holdout_group END AS holdout_group,
       CASE WHEN w.has_submarket_c = 1 THEN CAST(w.v_submarket_c AS VARCHAR) ELSE l.submarket_c END AS submarket_c,
       CASE WHEN w.has_experiment_tag_c = 1 THEN CAST(w.v_experiment_tag_c AS VARCHAR) ELSE l.experiment_tag_c END AS experiment_tag_c,
       CASE WHEN w.has_lead_tier_c = 1 THEN CAST(w.v_lead_tier_c AS VARCHAR) ELSE l.lead_tier_c END AS lead_tier_c,
       CASE WHEN w.has_lead_source = 1 THEN CAST(w.v_lead_source AS VARCHAR) ELSE l.lead_source END AS lead_source,
       CASE WHEN w.has_owner_id = 1 THEN CAST(w.v_owner_id AS VARCHAR) ELSE l.owner_id END AS owner_id,
       CASE WHEN w.has_created_date = 1 THEN CAST(w.v_created_date AS TIMESTAMP) ELSE l.created_date END AS created_date,
       CASE WHEN w.has_application_date_c = 1 THEN CAST(w.v_application_date_c AS DATE) ELSE l.application_date_c END AS application_date_c,
       CASE WHEN w.has_criminal_bgc_start_date_time_c = 1 THEN CAST(w.v_criminal_bgc_start_date_time_c AS TIMESTAMP) ELSE l.criminal_bgc_start_date_time_c END AS criminal_bgc_start_date_time_c,
       CASE WHEN w.has_criminal_bgc_passed_date_time_c = 1 THEN CAST(w.v_criminal_bgc_passed_date_time_c AS TIMESTAMP) ELSE l.criminal_bgc_passed_date_time_c END AS criminal_bgc_passed_date_time_c,
       CASE WHEN w.has_orientation_date_c = 1 THEN CAST(w.v_orientation_date_c AS DATE) ELSE l.orientation_date_c END AS orientation_date_c,
       CASE WHEN w.has_activation_date_c = 1 THEN CAST(w.v_activation_date_c AS DATE) ELSE l.activation_date_c END AS activation_date_c,
       CASE WHEN w.has_first_delivery_date_c = 1 THEN CAST(w.v_first_delivery_date_c AS DATE) ELSE l.first_delivery_date_c END AS first_delivery_date_c,
       CASE WHEN w.has_ownership_assigned_date_c = 1 THEN CAST(w.v_ownership_assigned_date_c AS DATE) ELSE l.ownership_assigned_date_c END AS ownership_assigned_date_c,
       CASE WHEN w.has_lead_received_date_c = 1 THEN CAST(w.v_lead_received_date_c AS DATE) ELSE l.lead_received_date_c END AS lead_received_date_c,
       CASE WHEN w.has_first_outbound_contact_attempt_date = 1 THEN CAST(w.v_first_outbound_contact_attempt_date AS DATE) ELSE l.first_outbound_contact_attempt_date END AS first_outbound_contact_attempt_date,
       CASE WHEN w.has_first_contact_date = 1 THEN CAST(w.v_first_contact_date AS DATE) ELSE l.first_contact_date END AS first_contact_date,
       greatest(l.last_modified_date, w.latest) AS last_modified_date
FROM leads l LEFT JOIN w ON w.lead_id = l.id

WITH c AS (
    SELECT ch.*, l.last_modified_date AS lead_modified, l.id IS NOT NULL AS known,
           CASE WHEN ch.field IN ('application_date_c', 'orientation_date_c', 'activation_date_c', 'first_delivery_date_c', 'ownership_assigned_date_c', 'lead_received_date_c', 'first_outbound_contact_attempt_date', 'first_contact_date') THEN CAST(CASE WHEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(new_value AS DATE) WHEN regexp_full_match(new_value, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(new_value, 7, 4) || '-' || substr(new_value, 1, 2) || '-' || substr(new_value, 4, 2) AS DATE) END AS VARCHAR)
                WHEN ch.field IN ('criminal_bgc_start_date_time_c', 'criminal_bgc_passed_date_time_c', 'created_date') THEN CAST(CASE WHEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?') THEN TRY_CAST(replace(replace(new_value, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS VARCHAR)
                WHEN ch.field IN ('holdout_group', 'submarket_c', 'experiment_tag_c', 'lead_tier_c', 'lead_source', 'owner_id') THEN new_value END AS value
    FROM (SELECT DISTINCT * FROM lead_changes) ch LEFT JOIN leads l ON l.id = ch.lead_id
), s AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown_lead'
                   WHEN new_value IS NOT NULL AND value IS NULL THEN 'void'
                   WHEN changed_at <= lead_modified THEN 'stale'
                   ELSE 'usable' END AS status
    FROM c
)
SELECT field, count(*) AS changes,
       count(*) FILTER (WHERE status = 'usable') AS usable,
       count(*) FILTER (WHERE status = 'stale') AS stale,
       count(*) FILTER (WHERE status = 'void') AS void,
       count(*) FILTER (WHERE status = 'unknown_lead') AS unknown_lead
FROM s GROUP BY field

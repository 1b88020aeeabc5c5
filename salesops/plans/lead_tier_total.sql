WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.owner_id, CAST(sum(CASE WHEN regexp_full_match(trim(l.lead_tier_c), '[+-]?[0-9]+') THEN TRY_CAST(trim(l.lead_tier_c) AS BIGINT) END) AS BIGINT) AS sum_lead_tier
FROM t LEFT JOIN leads l ON l.id = t.who_id
GROUP BY t.owner_id

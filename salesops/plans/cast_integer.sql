SELECT id, lead_tier_c, CASE WHEN regexp_full_match(trim(lead_tier_c), '[+-]?[0-9]+')
  THEN TRY_CAST(trim(lead_tier_c) AS BIGINT) END AS tier FROM leads

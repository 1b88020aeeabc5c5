WITH e AS (
    SELECT id, owner_id, first_delivery_date_c,
           CASE WHEN coalesce(ownership_assigned_date_c, lead_received_date_c) IS NOT NULL
                 AND application_date_c IS NOT NULL
            THEN least(coalesce(ownership_assigned_date_c, lead_received_date_c) + 21,
                       application_date_c + 45) END AS ownership_expiration_date
    FROM leads
)
SELECT id, owner_id, ownership_expiration_date,
       CAST(date_diff('day', DATE '2021-03-31', ownership_expiration_date) AS BIGINT) AS days_left
FROM e
WHERE first_delivery_date_c IS NULL
  AND ownership_expiration_date BETWEEN DATE '2021-03-31' AND DATE '2021-04-07'

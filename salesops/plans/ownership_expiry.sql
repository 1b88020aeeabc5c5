SELECT id,
       CASE WHEN coalesce(ownership_assigned_date_c, lead_received_date_c) IS NOT NULL
                 AND application_date_c IS NOT NULL
            THEN least(coalesce(ownership_assigned_date_c, lead_received_date_c) + 21,
                       application_date_c + 45) END AS ownership_expiration_date
FROM leads

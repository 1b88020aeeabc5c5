SELECT id, coalesce(ownership_assigned_date_c, lead_received_date_c) AS ownership_date_fix
FROM leads

SELECT id, ownership_assigned_date_c + 21 AS hold_ends, orientation_date_c - 10 AS ten_days_before_orientation FROM leads

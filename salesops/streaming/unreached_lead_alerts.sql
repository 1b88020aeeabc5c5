WITH reached AS (
  SELECT who_id, min(activity_timestamp) AS reached_at FROM tasks WHERE contact_flag GROUP BY who_id)
SELECT id, owner_id, created_date, created_date + INTERVAL 24 HOUR AS alert_at
FROM leads LEFT JOIN reached ON who_id = id
WHERE coalesce(reached_at > created_date + INTERVAL 24 HOUR, true)

SELECT owner_id, max(activity_timestamp) AS max_date
FROM tasks GROUP BY owner_id

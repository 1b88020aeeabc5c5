WITH c AS (
    SELECT l.id, t.owner_id, t.activity_timestamp,
           row_number() OVER (PARTITION BY l.id ORDER BY t.activity_timestamp, t.task_id) AS rn
    FROM tasks t JOIN leads l ON t.who_id = l.id
    WHERE t.contact_flag = true AND t.activity_timestamp IS NOT NULL
      AND l.first_delivery_date_c IS NOT NULL
)
SELECT id, owner_id, activity_timestamp AS first_touch_at FROM c WHERE rn = 1

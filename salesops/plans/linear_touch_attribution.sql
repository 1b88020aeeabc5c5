WITH t AS (SELECT DISTINCT * FROM tasks)
, q AS (
    SELECT l.id, t.owner_id
    FROM t JOIN leads l ON t.who_id = l.id
    WHERE t.contact_flag = true AND t.activity_timestamp IS NOT NULL
      AND l.first_delivery_date_c IS NOT NULL
      AND CAST(t.activity_timestamp AS DATE) <= l.first_delivery_date_c
), k AS (SELECT id, count(*) AS k FROM q GROUP BY id)
SELECT q.owner_id, sum(1.0::DOUBLE / k.k) AS credit, count(DISTINCT q.id) AS leads
FROM q JOIN k ON q.id = k.id
GROUP BY q.owner_id

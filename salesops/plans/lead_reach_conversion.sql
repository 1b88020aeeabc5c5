WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.owner_id, count(DISTINCT t.who_id) AS lead_count,
       count(DISTINCT CASE WHEN l.first_delivery_date_c IS NOT NULL THEN l.id END) AS distinct_fd
FROM t LEFT JOIN leads l ON l.id = t.who_id
GROUP BY t.owner_id

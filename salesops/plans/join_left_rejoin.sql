WITH f AS (SELECT l.id, t.contact_flag FROM leads l LEFT JOIN (SELECT DISTINCT task_id, who_id, contact_flag FROM tasks) t ON l.id = t.who_id),
c AS (SELECT id, sum(CASE WHEN contact_flag THEN 1 END) AS contacts FROM f GROUP BY id)
SELECT l.id, l.submarket_c, c.contacts FROM leads l LEFT JOIN c ON c.id = l.id

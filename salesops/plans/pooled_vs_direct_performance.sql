WITH t AS (SELECT DISTINCT * FROM tasks)
, j AS (
    SELECT coalesce(l.experiment_tag_c IN ('pool_dial_pilot_2020q4', 'standard_pool'), false) AS pooled, t.contact_flag, l.id,
           l.first_delivery_date_c
    FROM t LEFT JOIN leads l ON l.id = t.who_id
)
SELECT pooled, count(*) AS tasks, count(*) FILTER (WHERE contact_flag = true) AS contacts,
       count(DISTINCT id) AS leads,
       count(DISTINCT CASE WHEN first_delivery_date_c IS NOT NULL THEN id END) AS delivered_leads
FROM j GROUP BY pooled

WITH w AS (
    SELECT submarket_c, CAST(date_trunc('week', CAST(created_date AS DATE)) AS DATE) AS created_week,
           count(*) AS leads, count(first_delivery_date_c) AS delivered
    FROM leads WHERE submarket_c IS NOT NULL
    GROUP BY ALL
)
SELECT w.submarket_c, w.created_week, w.leads, w.delivered,
       coalesce(p.leads, 0) AS leads_prev, coalesce(p.delivered, 0) AS delivered_prev,
       w.leads - coalesce(p.leads, 0) AS leads_change,
       w.delivered - coalesce(p.delivered, 0) AS delivered_change
FROM w LEFT JOIN w p ON p.submarket_c = w.submarket_c AND p.created_week = w.created_week - 7

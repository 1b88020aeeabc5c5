WITH d AS (
    SELECT submarket_c, date_diff('day', CAST(created_date AS DATE), first_delivery_date_c) AS days
    FROM leads WHERE first_delivery_date_c IS NOT NULL
), r AS (
    SELECT submarket_c, days,
           row_number() OVER (PARTITION BY submarket_c ORDER BY days) AS rn,
           count(*) OVER (PARTITION BY submarket_c) AS n
    FROM d
)
SELECT submarket_c, max(n) AS delivered_leads,
       CAST(max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN days END) AS BIGINT) AS median_days,
       CAST(max(days) AS BIGINT) AS max_days
FROM r GROUP BY submarket_c

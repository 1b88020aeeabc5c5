-- Every creation-to-contact delay per market with its rank, for checking approximate percentiles.
WITH d AS (
    SELECT submarket_c, date_diff('day', CAST(created_date AS DATE), first_contact_date) AS days
    FROM leads WHERE first_contact_date IS NOT NULL
)
SELECT submarket_c, days,
       row_number() OVER (PARTITION BY submarket_c ORDER BY days) AS rank,
       count(*) OVER (PARTITION BY submarket_c) AS n
FROM d

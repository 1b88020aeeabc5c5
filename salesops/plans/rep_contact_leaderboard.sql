WITH t AS (SELECT DISTINCT * FROM tasks)
, c AS (
    SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS month, owner_id, count(*) AS contacts
    FROM t
    WHERE contact_flag = true AND owner_id IS NOT NULL AND activity_timestamp IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY contacts DESC, owner_id ASC) AS INTEGER) AS rank,
           owner_id, contacts
    FROM c
)
SELECT month, rank, owner_id, contacts FROM r WHERE rank <= 10

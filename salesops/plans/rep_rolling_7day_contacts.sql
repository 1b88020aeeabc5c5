WITH t AS (SELECT DISTINCT * FROM tasks)
, d AS (
    SELECT owner_id, CAST(activity_timestamp AS DATE) AS day,
           count(*) FILTER (WHERE contact_flag = true) AS contacts_day
    FROM t WHERE owner_id IS NOT NULL AND activity_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT a.owner_id, a.day, a.contacts_day,
       CAST((SELECT sum(b.contacts_day) FROM d b
             WHERE b.owner_id = a.owner_id AND b.day BETWEEN a.day - 6 AND a.day) AS BIGINT) AS contacts_7d
FROM d a

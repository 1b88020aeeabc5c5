WITH t AS (SELECT DISTINCT * FROM tasks)
, r AS (
    SELECT p.manager, p.sales_rep, t.contact_flag
    FROM t JOIN personnel p ON p.user_id = t.owner_id
    WHERE p.manager IS NOT NULL
)
SELECT 'rep' AS level, manager, sales_rep, count(*) AS tasks,
       count(*) FILTER (WHERE contact_flag = true) AS contacts
FROM r GROUP BY manager, sales_rep
UNION ALL
SELECT 'manager', manager, NULL, count(*), count(*) FILTER (WHERE contact_flag = true)
FROM r GROUP BY manager
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(*) FILTER (WHERE contact_flag = true)
FROM r

-- Every talk-time value of each owner with its rank, for checking approximate percentiles.
WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT owner_id, call_minutes,
       row_number() OVER (PARTITION BY owner_id ORDER BY call_minutes) AS rank,
       count(*) OVER (PARTITION BY owner_id) AS n
FROM t WHERE call_minutes IS NOT NULL

WITH t AS (SELECT DISTINCT * FROM tasks)
, o AS (
    SELECT owner_id, activity_timestamp, task_id,
           lag(activity_timestamp) OVER (PARTITION BY owner_id ORDER BY activity_timestamp, task_id) AS prev
    FROM t WHERE owner_id IS NOT NULL AND activity_timestamp IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR activity_timestamp > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY owner_id ORDER BY activity_timestamp, task_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM o
)
SELECT owner_id, min(activity_timestamp) AS session_start, max(activity_timestamp) AS session_end,
       count(*) AS tasks
FROM s GROUP BY owner_id, sid

WITH t AS (SELECT DISTINCT task_id, owner_id, activity_timestamp, contact_flag FROM tasks),
r AS (SELECT task_id, row_number() OVER (PARTITION BY owner_id, date_trunc('month', activity_timestamp)
        ORDER BY activity_timestamp, task_id) AS contact_number
      FROM t WHERE contact_flag AND activity_timestamp IS NOT NULL)
SELECT t.task_id, r.contact_number FROM t LEFT JOIN r ON r.task_id = t.task_id

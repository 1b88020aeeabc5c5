WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT t.task_id,
       CASE WHEN date_diff('day', l.orientation_date_c, l.ownership_assigned_date_c) < 10 THEN true END AS less_than_10_day_apprv
FROM t LEFT JOIN leads l ON l.id = t.who_id

SELECT t.task_id, t.activity_date BETWEEN l.application_date_c AND l.orientation_date_c AS between_application_and_orientation
FROM (SELECT DISTINCT task_id, who_id, activity_date FROM tasks) t LEFT JOIN leads l ON l.id = t.who_id

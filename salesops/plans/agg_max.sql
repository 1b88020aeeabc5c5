SELECT owner_id, max(activity_timestamp) AS latest_activity, max(activity_date) AS latest_day
FROM (SELECT DISTINCT task_id, owner_id, activity_timestamp, activity_date FROM tasks) GROUP BY 1

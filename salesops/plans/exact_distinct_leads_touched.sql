SELECT owner_id, CAST(date_trunc('month', activity_timestamp) AS DATE) AS month,
       count(DISTINCT who_id) AS leads
FROM tasks WHERE activity_timestamp IS NOT NULL
GROUP BY ALL

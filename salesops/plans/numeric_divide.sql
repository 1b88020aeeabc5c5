SELECT task_id, (CASE WHEN regexp_full_match(five_9_wrap_time_c, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(substr(five_9_wrap_time_c, 1, 2) AS BIGINT) * 3600 + CAST(substr(five_9_wrap_time_c, 4, 2) AS BIGINT) * 60 + CAST(substr(five_9_wrap_time_c, 7, 2) AS BIGINT) END) / 60 AS wrap_minutes FROM (SELECT DISTINCT task_id, five_9_wrap_time_c FROM tasks)

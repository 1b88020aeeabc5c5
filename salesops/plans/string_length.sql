SELECT task_id, length(five_9_wrap_time_c) AS wrap_length, length(five_9_wrap_time_c) = 8 AS eight_characters FROM (SELECT DISTINCT task_id, five_9_wrap_time_c FROM tasks)

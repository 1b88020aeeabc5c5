WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT owner_id, sum(call_minutes) AS sum_talk_time,
       CAST(sum(CASE WHEN call_minutes > 0.116666 THEN 1 END) AS BIGINT) AS calls_over_7Sec
FROM t GROUP BY owner_id

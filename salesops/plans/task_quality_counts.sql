WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT 'null_owner' AS rule, count(*) AS tasks FROM t WHERE owner_id IS NULL
UNION ALL
SELECT 'unknown_owner' AS rule, count(*) AS tasks FROM t WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM personnel)
UNION ALL
SELECT 'null_who' AS rule, count(*) AS tasks FROM t WHERE who_id IS NULL
UNION ALL
SELECT 'unknown_lead' AS rule, count(*) AS tasks FROM t WHERE who_id IS NOT NULL AND who_id NOT IN (SELECT id FROM leads)
UNION ALL
SELECT 'null_timestamp' AS rule, count(*) AS tasks FROM t WHERE activity_timestamp IS NULL
UNION ALL
SELECT 'future_timestamp' AS rule, count(*) AS tasks FROM t WHERE activity_timestamp > TIMESTAMP '2021-03-31 12:00:00'
UNION ALL
SELECT 'invalid_wrap' AS rule, count(*) AS tasks FROM t WHERE five_9_wrap_time_c IS NOT NULL AND five_9_wrap_time_c <> '' AND NOT regexp_full_match(five_9_wrap_time_c, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'unknown_disposition' AS rule, count(*) AS tasks FROM t WHERE call_disposition IS NOT NULL AND call_disposition NOT IN ('Planned Action', 'Priority Follow-Up', 'Standard Follow-Up', 'Deprioritized Follow-Up', 'Do Not Call') AND call_disposition NOT IN ('No Conversation Follow-up', 'No Conversation Follow-Up', 'No Answer', 'No  Answer', 'No  Answer - Left VM', 'Abandon', 'Sent To Voicemail', 'Voicemail', 'Busy', 'Requested Callback', 'No Disposition')

WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT task_id,
       CASE WHEN call_disposition IN ('Planned Action', 'Priority Follow-Up', 'Standard Follow-Up', 'Deprioritized Follow-Up', 'Do Not Call') THEN 'Contacted'
            WHEN call_disposition IN ('No Conversation Follow-up', 'No Conversation Follow-Up', 'No Answer', 'No  Answer', 'No  Answer - Left VM', 'Abandon', 'Sent To Voicemail', 'Voicemail', 'Busy', 'Requested Callback', 'No Disposition') THEN 'No_Contact' END AS dispo_contact
FROM t

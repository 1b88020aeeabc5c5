SELECT task_id, call_disposition FROM (SELECT DISTINCT task_id, call_disposition FROM tasks)
WHERE call_disposition IN ('Planned Action', 'Priority Follow-Up', 'Standard Follow-Up', 'Deprioritized Follow-Up', 'Do Not Call')

WITH t AS (SELECT DISTINCT * FROM tasks)
SELECT m.submarket_c, m.launch_phase,
       (SELECT count(*) FROM leads l WHERE l.submarket_c = m.submarket_c) AS leads,
       (SELECT count(*) FROM leads l WHERE l.submarket_c = m.submarket_c AND l.holdout_group = 'Treatment') AS treatment_leads,
       (SELECT count(*) FROM t JOIN leads l ON t.who_id = l.id WHERE l.submarket_c = m.submarket_c) AS tasks,
       (SELECT count(DISTINCT t.owner_id) FROM t JOIN leads l ON t.who_id = l.id WHERE l.submarket_c = m.submarket_c) AS reps
FROM markets m

WITH t AS (SELECT DISTINCT task_id, owner_id, who_id, activity_timestamp, contact_flag, call_disposition FROM tasks)
SELECT t.task_id, t.owner_id, t.who_id, t.activity_timestamp, t.contact_flag, t.call_disposition,
       p.sales_rep, p.manager, l.experiment_tag_c AS lead_experiment_tag_c, l.submarket_c, l.holdout_group,
       l.orientation_date_c, l.first_delivery_date_c
FROM t
LEFT JOIN personnel p ON p.user_id = t.owner_id
LEFT JOIN leads l ON l.id = t.who_id

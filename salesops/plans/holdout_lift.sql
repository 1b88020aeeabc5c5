WITH a AS (
    SELECT submarket_c,
           count(*) FILTER (WHERE holdout_group = 'Treatment') AS treatment_leads,
           count(*) FILTER (WHERE holdout_group = 'Control') AS control_leads,
           count(*) FILTER (WHERE holdout_group = 'Treatment' AND first_delivery_date_c IS NOT NULL) AS t_fd,
           count(*) FILTER (WHERE holdout_group = 'Control' AND first_delivery_date_c IS NOT NULL) AS c_fd
    FROM leads
    WHERE submarket_c IS NOT NULL AND holdout_group IN ('Treatment', 'Control')
    GROUP BY submarket_c
)
SELECT submarket_c, treatment_leads, control_leads,
       CASE WHEN treatment_leads > 0 THEN t_fd / treatment_leads END AS treatment_fd_rate,
       CASE WHEN control_leads > 0 THEN c_fd / control_leads END AS control_fd_rate,
       CASE WHEN treatment_leads > 0 THEN t_fd / treatment_leads END
         - CASE WHEN control_leads > 0 THEN c_fd / control_leads END AS lift
FROM a

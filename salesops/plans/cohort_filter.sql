-- Treatment leads in the pre-launch markets.
SELECT id, submarket_c
FROM leads
WHERE holdout_group = 'Treatment' AND submarket_c IN (SELECT submarket_c FROM markets WHERE launch_phase = 'prelaunch')

WITH g AS (SELECT *, count(*) AS copies FROM task_exports GROUP BY ALL),
v AS (SELECT *, count(*) OVER (PARTITION BY task_id) AS versions FROM g),
every_row AS (SELECT *, unnest(range(copies)) AS copy FROM v WHERE versions > 1)
SELECT * EXCLUDE (copy) FROM every_row

WITH t AS (
  SELECT DISTINCT l.id, l.first_delivery_date_c IS NOT NULL AS done, task_id, activity_timestamp AS ts, call_disposition AS o
  FROM tasks JOIN leads l ON who_id = l.id
  WHERE activity_timestamp IS NOT NULL AND trim(call_disposition) <> ''
    AND (first_delivery_date_c IS NULL OR activity_timestamp::DATE < first_delivery_date_c)),
lists AS (SELECT id, done, list(o ORDER BY ts, task_id) AS os FROM t GROUP BY ALL),
sizes AS (SELECT count(*) FILTER (WHERE done) AS d, count(*) FILTER (WHERE NOT done) AS o FROM lists),
starts AS (SELECT id, done, os, unnest(range(1, len(os))) AS i FROM lists),
runs AS (SELECT DISTINCT id, done, os[i:i + n] AS outcomes FROM starts, range(1, 60) r(n) WHERE i + n <= len(os))
SELECT outcomes, count(*) FILTER (WHERE done) AS delivered, count(*) FILTER (WHERE NOT done) AS open,
       count(*) FILTER (WHERE done) / max(d) AS delivered_share, count(*) FILTER (WHERE NOT done) / nullif(max(sizes.o), 0) AS open_share
FROM runs, sizes GROUP BY outcomes
HAVING count(*) FILTER (WHERE done) >= greatest(2, 0.01 * max(d))

WITH t AS (
  SELECT DISTINCT task_id, owner_id, activity_timestamp AS s, floor(call_minutes * 60 + 0.5)::BIGINT AS secs
  FROM tasks
  WHERE owner_id IS NOT NULL AND activity_timestamp IS NOT NULL AND isfinite(call_minutes) AND call_minutes > 0),
c AS (SELECT task_id, owner_id, s, s + to_seconds(secs) AS e FROM t WHERE secs > 0)
SELECT a.task_id, a.owner_id, a.s AS call_start, a.e AS call_end, count(*) AS overlaps
FROM c a JOIN c b ON a.owner_id = b.owner_id AND a.task_id <> b.task_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL

WITH arms AS (
  SELECT submarket_c, holdout_group, count(*) AS n, count(first_delivery_date_c) / count(*) AS p
  FROM leads WHERE submarket_c IS NOT NULL AND holdout_group IN ('Treatment', 'Control') GROUP BY ALL),
bounds AS (
  SELECT *, (p + 3.8416 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) AS a,
         (p + 3.8416 / (2 * n) + 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) AS b
  FROM arms)
SELECT t.submarket_c, t.n AS treatment_leads, c.n AS control_leads, t.p - c.p AS lift,
       t.p - c.p - sqrt((t.p - t.a) ** 2 + (c.b - c.p) ** 2) AS low,
       t.p - c.p + sqrt((t.b - t.p) ** 2 + (c.p - c.a) ** 2) AS high
FROM bounds t JOIN bounds c USING (submarket_c)
WHERE t.holdout_group = 'Treatment' AND c.holdout_group = 'Control'

-- Monday creation week on or after the Sunday week of 2021-03-31 minus 10 weeks.
SELECT id FROM leads
WHERE CAST(date_trunc('week', CAST(created_date AS DATE)) AS DATE) >= DATE '2021-03-31' - CAST(dayofweek(DATE '2021-03-31') AS INTEGER) - 70

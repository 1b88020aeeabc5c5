SELECT lower(regexp_replace(sales_rep, '^\s+|\s+$', '', 'g')) AS name_key,
       count(DISTINCT user_id) AS users, count(DISTINCT sales_rep) AS exact_variants
FROM personnel
GROUP BY 1
HAVING count(DISTINCT user_id) >= 2

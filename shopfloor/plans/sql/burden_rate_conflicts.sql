-- Activity keys listed more than once in the burden rates.
SELECT activity_key, count(*) AS entries, count(DISTINCT work_center) AS work_centers,
       min(rate) AS min_rate, max(rate) AS max_rate, bool_or(rate IS NULL) AS has_null_rate
FROM burden_rates WHERE activity_key IS NOT NULL
GROUP BY activity_key HAVING count(*) >= 2

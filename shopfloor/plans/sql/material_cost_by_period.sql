-- Outlier-free mean price per material for every window of five consecutive periods.
WITH keys AS (
  SELECT period_key, row_number() OVER (ORDER BY y, p, period_key) AS rnk FROM (
    SELECT DISTINCT period_key, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
    FROM purchase_history WHERE regexp_full_match(period_key, '[0-9]+'))
), windows AS (
  SELECT e.period_key AS end_key, s.period_key FROM keys e JOIN keys s ON s.rnk BETWEEN e.rnk - 4 AND e.rnk
  WHERE e.rnk >= 5
), priced AS (
  SELECT w.end_key, h.material, CAST(replace(replace(h.price_text, '$', ''), ',', '') AS DOUBLE) AS price,
         CAST(CAST(replace(replace(h.price_text, '$', ''), ',', '') AS DECIMAL(18, 4)) * 100 AS DOUBLE) AS cents
  FROM purchase_history h JOIN windows w ON h.period_key = w.period_key WHERE h.material IS NOT NULL
), fences AS (
  SELECT end_key, material, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3
  FROM priced WHERE cents IS NOT NULL GROUP BY ALL
), listed AS (
  SELECT material FROM frame_parts UNION SELECT material FROM excluded_parts
)
SELECT r.end_key AS period_key, r.material, avg(r.price) AS cost
FROM priced r JOIN fences f ON r.material = f.material AND r.end_key = f.end_key
WHERE r.cents >= f.q1 - 1.5 * (f.q3 - f.q1) AND r.cents <= f.q3 + 1.5 * (f.q3 - f.q1)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.material = r.material)
GROUP BY 1, 2

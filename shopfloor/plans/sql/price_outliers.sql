-- Prices of the five newest periods outside their material's fences.
WITH keys AS (
  SELECT DISTINCT period_key, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
  FROM purchase_history WHERE regexp_full_match(period_key, '[0-9]+')
), newest AS (
  SELECT period_key FROM keys ORDER BY y DESC, p DESC, period_key DESC LIMIT 5
), priced AS (
  SELECT row_seq, period_key, material, CAST(replace(replace(price_text, '$', ''), ',', '') AS DOUBLE) AS price,
         CAST(CAST(replace(replace(price_text, '$', ''), ',', '') AS DECIMAL(18, 4)) * 100 AS DOUBLE) AS cents
  FROM purchase_history
  WHERE period_key IN (SELECT period_key FROM newest) AND material IS NOT NULL
), fences AS (
  SELECT material, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3
  FROM priced WHERE cents IS NOT NULL GROUP BY material
)
SELECT r.row_seq, r.period_key, r.material, r.price, (f.q1 - 1.5 * (f.q3 - f.q1)) / 100 AS lower_fence,
       (f.q3 + 1.5 * (f.q3 - f.q1)) / 100 AS upper_fence
FROM priced r JOIN fences f ON r.material = f.material
WHERE r.cents < f.q1 - 1.5 * (f.q3 - f.q1) OR r.cents > f.q3 + 1.5 * (f.q3 - f.q1)

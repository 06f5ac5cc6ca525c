-- Each hand-set material cost beside the computed cost it replaces.
WITH keys AS (
  SELECT DISTINCT period_key, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
  FROM purchase_history WHERE regexp_full_match(period_key, '[0-9]+')
), newest AS (
  SELECT period_key FROM keys ORDER BY y DESC, p DESC, period_key DESC LIMIT 5
), priced AS (
  SELECT material, CAST(replace(replace(price_text, '$', ''), ',', '') AS DOUBLE) AS price,
         CAST(CAST(replace(replace(price_text, '$', ''), ',', '') AS DECIMAL(18, 4)) * 100 AS DOUBLE) AS cents FROM purchase_history
  WHERE period_key IN (SELECT period_key FROM newest) AND material IS NOT NULL
), fences AS (
  SELECT material, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3
  FROM priced WHERE cents IS NOT NULL GROUP BY material
), costs AS (
  SELECT r.material, avg(r.price) AS cost FROM priced r JOIN fences f ON r.material = f.material
  WHERE r.cents >= f.q1 - 1.5 * (f.q3 - f.q1) AND r.cents <= f.q3 + 1.5 * (f.q3 - f.q1)
  GROUP BY r.material
), listed AS (
  SELECT material FROM frame_parts UNION SELECT material FROM excluded_parts
), computed AS (
  SELECT c.* FROM costs c
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.material IS NOT DISTINCT FROM c.material)
)
SELECT o.material, o.cost AS override_cost, c.cost AS computed_cost, c.cost IS NOT NULL AS applied
FROM cost_overrides o LEFT JOIN computed c ON o.material = c.material

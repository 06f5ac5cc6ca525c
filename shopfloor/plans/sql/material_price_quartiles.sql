-- Exact quartiles of each material's purchase prices over the whole history.
WITH priced AS (
  SELECT material, CAST(replace(replace(price_text, '$', ''), ',', '') AS DOUBLE) AS price FROM purchase_history
  WHERE material IS NOT NULL
)
SELECT material, count(*) AS prices, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3
FROM priced WHERE price IS NOT NULL GROUP BY material

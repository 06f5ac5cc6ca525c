-- Purchase price history per material, each price compared with the material's next price.
WITH keyed AS (
  SELECT *, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
  FROM purchase_history WHERE regexp_full_match(period_key, '[0-9]+')
), triples AS (
  SELECT period_key, y, p, material, price_text, min(row_seq) AS row_seq FROM keyed GROUP BY ALL
), priced AS (
  SELECT *, CAST(replace(replace(price_text, '$', ''), ',', '') AS DOUBLE) AS c FROM triples
  WHERE material IS NOT NULL
), compared AS (
  SELECT *, lead(c) OVER (PARTITION BY material ORDER BY y, p, row_seq) AS compared_cost FROM priced
)
SELECT period_key, material, round_even(c * 100, 0) / 100 AS cost, compared_cost,
       coalesce(CASE WHEN c IS NULL OR compared_cost IS NULL THEN NULL
                     WHEN compared_cost <> 0 THEN sign(c - compared_cost) * sign(compared_cost) * (n // d + CASE WHEN 2 * (n % d) > d OR 2 * (n % d) = d AND (n // d) % 2 = 1 THEN 1 ELSE 0 END) / 100
                     WHEN c > 0 THEN CAST('inf' AS DOUBLE)
                     WHEN c < 0 THEN CAST('-inf' AS DOUBLE) END, 0.0) AS change
FROM (SELECT *, abs(CAST(round(10000 * c) - round(10000 * compared_cost) AS HUGEINT)) * 100 AS n,
             abs(CAST(round(10000 * compared_cost) AS HUGEINT)) AS d FROM compared)

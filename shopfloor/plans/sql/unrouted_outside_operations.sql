-- Outside operations bought for a material whose routing lacks that outside step.
WITH lines AS (
  SELECT *, CAST(nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS INTEGER) AS m,
         coalesce(nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), ''), 'nan') AS y
  FROM outside_orders
  WHERE po_amount IS NOT NULL AND NOT coalesce(contains(description, 'QN'), false)
), labelled AS (
  SELECT *, CASE WHEN m BETWEEN 1 AND 12 THEN 'Q' || CAST(CAST(ceil(m / 3) AS INTEGER) AS VARCHAR)
                 ELSE 'nan' END || ' ' || y AS quarter
  FROM lines WHERE m IS NOT NULL
), bought AS (
  SELECT material, CAST(trunc(TRY_CAST(operation AS DOUBLE)) AS BIGINT) AS operation, po_amount FROM labelled
  WHERE material IS NOT NULL AND material <> '#' AND operation IS NOT NULL AND NOT contains(operation, 'Not')
)
SELECT b.material, b.operation, count(*) AS lines,
       CAST(round_even(sum(CAST(po_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS spend
FROM bought b
WHERE b.operation IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM routing_steps r
  WHERE starts_with(r.activity_key, '21-') AND r.material = b.material AND r.operation = b.operation)
GROUP BY 1, 2

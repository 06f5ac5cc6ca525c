-- Mean outside-service price per quarter, material and operation text.
WITH lines AS (
  SELECT *, CAST(nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS INTEGER) AS m,
         coalesce(nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), ''), 'nan') AS y
  FROM outside_orders
  WHERE po_amount IS NOT NULL AND NOT coalesce(contains(description, 'QN'), false)
), labelled AS (
  SELECT *, CASE WHEN m BETWEEN 1 AND 12 THEN 'Q' || CAST(CAST(ceil(m / 3) AS INTEGER) AS VARCHAR)
                 ELSE 'nan' END || ' ' || y AS quarter
  FROM lines WHERE m IS NOT NULL
), means AS (
  SELECT quarter, material, operation, avg(CAST(po_price AS DECIMAL(24, 6))) AS mean_price, count(*) AS lines
  FROM labelled WHERE material IS NOT NULL AND operation IS NOT NULL
  GROUP BY ALL HAVING count(po_price) > 0
)
SELECT quarter, material, operation, CAST(trunc(TRY_CAST(operation AS DOUBLE)) AS BIGINT) AS operation_number,
       lines, CAST(mean_price AS DOUBLE) AS mean_price
FROM means WHERE NOT contains(operation, 'Not')

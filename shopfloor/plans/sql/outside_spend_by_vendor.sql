-- Outside-service spend per vendor and quarter on accepted lines.
WITH lines AS (
  SELECT *, CAST(nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS INTEGER) AS m,
         coalesce(nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), ''), 'nan') AS y
  FROM outside_orders
  WHERE po_amount IS NOT NULL AND NOT coalesce(contains(description, 'QN'), false)
), labelled AS (
  SELECT *, CASE WHEN m BETWEEN 1 AND 12 THEN 'Q' || CAST(CAST(ceil(m / 3) AS INTEGER) AS VARCHAR)
                 ELSE 'nan' END || ' ' || y AS quarter
  FROM lines WHERE m IS NOT NULL
)
SELECT quarter, vendor, count(*) AS lines,
       CAST(round_even(sum(CAST(po_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS spend,
       count(DISTINCT CASE WHEN material <> '#' THEN material END) AS materials
FROM labelled GROUP BY quarter, vendor

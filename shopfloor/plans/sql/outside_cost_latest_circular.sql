-- Latest plausible outside cost per material, the first quarter checked against the last.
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
  SELECT quarter, material, operation, avg(CAST(po_price AS DECIMAL(24, 6))) AS mean_price
  FROM labelled WHERE material IS NOT NULL AND operation IS NOT NULL
  GROUP BY ALL HAVING count(po_price) > 0
), numbered AS (
  SELECT *, CAST(trunc(TRY_CAST(operation AS DOUBLE)) AS BIGINT) AS operation_number FROM means
  WHERE NOT contains(operation, 'Not')
), costs AS (
  SELECT n.quarter, n.material, round_even(CAST(sum(n.mean_price) AS DECIMAL(38, 9)), 2) AS cost
  FROM numbered n JOIN routing_steps r
    ON r.material = n.material AND r.operation = n.operation_number AND starts_with(r.activity_key, '21-')
  WHERE n.material <> '#'
  GROUP BY 1, 2
), positions AS (
  SELECT quarter, min(year * 100 + month) AS first FROM fiscal_calendar GROUP BY quarter
), ordered AS (
  SELECT c.*, lag(c.cost) OVER (PARTITION BY c.material
           ORDER BY p.first IS NULL, p.first, c.quarter) AS previous_cost
  FROM costs c LEFT JOIN positions p ON c.quarter = p.quarter
), based AS (
  SELECT o.*, p.first,
         CASE WHEN row_number() OVER w = 1 THEN last_value(o.cost) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
              ELSE lag(o.cost) OVER w END AS baseline
  FROM ordered o LEFT JOIN positions p ON o.quarter = p.quarter
  WINDOW w AS (PARTITION BY o.material ORDER BY p.first IS NULL, p.first, o.quarter)
)
SELECT material, CAST(arg_max(cost, (first IS NULL, first, quarter)) AS DOUBLE) AS cost
FROM based WHERE cost < baseline * 10 GROUP BY material

-- Quarterly outside cost trend, repeated routing entries counted once.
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
  FROM numbered n JOIN (SELECT DISTINCT material, operation FROM routing_steps
                        WHERE starts_with(activity_key, '21-')) r
    ON r.material = n.material AND r.operation = n.operation_number
  WHERE n.material <> '#'
  GROUP BY 1, 2
), positions AS (
  SELECT quarter, min(year * 100 + month) AS first FROM fiscal_calendar GROUP BY quarter
), ordered AS (
  SELECT c.*, lag(c.cost) OVER (PARTITION BY c.material
           ORDER BY p.first IS NULL, p.first, c.quarter) AS previous_cost
  FROM costs c LEFT JOIN positions p ON c.quarter = p.quarter
)
SELECT quarter, material, CAST(cost AS DOUBLE) AS cost, CAST(previous_cost AS DOUBLE) AS previous_cost,
       CASE WHEN previous_cost IS NULL THEN 0.0
            WHEN previous_cost = 0 THEN CASE WHEN cost = 0 THEN 0.0 END
            ELSE sign(cost - previous_cost) * sign(previous_cost) * (n // d + CASE WHEN 2 * (n % d) > d OR 2 * (n % d) = d AND (n // d) % 2 = 1 THEN 1 ELSE 0 END) / 100
       END AS change
FROM (SELECT *, abs(CAST(10000 * (cost - previous_cost) AS HUGEINT)) AS n, abs(CAST(100 * previous_cost AS HUGEINT)) AS d
      FROM ordered)

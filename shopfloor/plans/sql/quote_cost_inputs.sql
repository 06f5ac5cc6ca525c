-- Material cost, latest outside cost and planned hours per material side by side.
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
), material_costs AS (
  SELECT c.material, coalesce(o.cost, c.cost) AS cost
  FROM costs c LEFT JOIN cost_overrides o ON c.material = o.material
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.material IS NOT DISTINCT FROM c.material)
),
lines AS (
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
), outside_costs AS (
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
  FROM outside_costs c LEFT JOIN positions p ON c.quarter = p.quarter
), ranked AS (
  SELECT o.*, p.first FROM ordered o LEFT JOIN positions p ON o.quarter = p.quarter
  WHERE o.cost < o.previous_cost * 10
), outside_latest AS (
  SELECT material, CAST(arg_max(cost, (first IS NULL, first, quarter)) AS DOUBLE) AS cost
  FROM ranked GROUP BY material
),
rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
), cleaned AS (
  SELECT l.* FROM labor_bookings l
  LEFT JOIN rates r ON l.activity_key IS NOT DISTINCT FROM r.activity_key
  WHERE l.material IS DISTINCT FROM '#' AND l.work_order IS DISTINCT FROM '#'
    AND r.rate IS DISTINCT FROM 0
), qty AS (
  SELECT material, avg(operation_qty) AS mean_qty FROM cleaned WHERE material IS NOT NULL GROUP BY material
), steps AS (
  SELECT s.*, coalesce(q.mean_qty, s.base_qty) AS quantity,
         s.setup + CASE WHEN s.run_unit = 'H' THEN s.labor_run ELSE s.labor_run / 60 END AS numerator
  FROM routing_steps s LEFT JOIN qty q ON s.material = q.material
  WHERE s.setup_unit IS DISTINCT FROM '#'
), valued AS (
  SELECT material, activity_key,
         CASE WHEN numerator IS NULL OR quantity IS NULL THEN NULL
              WHEN quantity <> 0 THEN numerator / quantity
              WHEN numerator > 0 THEN CAST('inf' AS DOUBLE)
              WHEN numerator < 0 THEN CAST('-inf' AS DOUBLE) END AS step_hours
  FROM steps
), planned AS (
  SELECT v.material, coalesce(sum(v.step_hours), 0) AS planned_hours_per_unit
  FROM valued v LEFT JOIN rates r ON v.activity_key IS NOT DISTINCT FROM r.activity_key
  WHERE r.rate IS DISTINCT FROM 0 AND v.material IS NOT NULL
  GROUP BY v.material
)
SELECT m.material, c.cost AS material_cost, o.cost AS outside_cost, p.planned_hours_per_unit
FROM (SELECT material FROM material_costs UNION SELECT material FROM outside_latest
      UNION SELECT material FROM planned) m
LEFT JOIN material_costs c ON c.material = m.material
LEFT JOIN outside_latest o ON o.material = m.material
LEFT JOIN planned p ON p.material = m.material

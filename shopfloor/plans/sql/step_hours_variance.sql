-- Planned against actual hours per unit for each (material, operation) routing step.
WITH rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
), cleaned AS (
  SELECT l.* FROM labor_bookings l
  LEFT JOIN rates r ON l.activity_key IS NOT DISTINCT FROM r.activity_key
  WHERE l.material IS DISTINCT FROM '#' AND l.work_order IS DISTINCT FROM '#'
    AND r.rate IS DISTINCT FROM 0
), groups AS (
  SELECT material, work_order, operation_qty,
         CAST(coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS DOUBLE) AS hours_worked
  FROM cleaned
  WHERE material IS NOT NULL AND work_order IS NOT NULL AND operation_qty IS NOT NULL
  GROUP BY ALL
), usable AS (
  SELECT *, hours_worked / operation_qty AS hours_per_unit FROM groups WHERE operation_qty <> 0
), best AS (
  SELECT work_order, arg_max(material, (material, operation_qty)) AS material,
         arg_max(operation_qty, (material, operation_qty)) AS operation_qty,
         arg_max(hours_worked, (material, operation_qty)) AS hours_worked,
         arg_max(hours_per_unit, (material, operation_qty)) AS hours_per_unit
  FROM usable GROUP BY work_order
), periods AS (
  SELECT work_order, arg_max_null(fiscal_period, row_seq) AS fiscal_period FROM cleaned GROUP BY work_order
), trends AS (
  SELECT b.material, p.work_order, b.operation_qty
  FROM periods p JOIN best b ON p.work_order IS NOT DISTINCT FROM b.work_order
  WHERE regexp_matches(p.fiscal_period, '\s\d{2}') AND regexp_matches(p.fiscal_period, '\s\d{4}')
    AND b.material IS NOT NULL
), qty AS (
  SELECT material, avg(operation_qty) AS mean_qty FROM cleaned WHERE material IS NOT NULL GROUP BY material
), steps AS (
  SELECT s.*, coalesce(q.mean_qty, s.base_qty) AS quantity,
         s.setup + CASE WHEN s.run_unit = 'H' THEN s.labor_run ELSE s.labor_run / 60 END AS numerator
  FROM routing_steps s LEFT JOIN qty q ON s.material = q.material
  WHERE s.setup_unit IS DISTINCT FROM '#'
), valued AS (
  SELECT material, operation, activity_key,
         CASE WHEN numerator IS NULL OR quantity IS NULL THEN NULL
              WHEN quantity <> 0 THEN numerator / quantity
              WHEN numerator > 0 THEN CAST('inf' AS DOUBLE)
              WHEN numerator < 0 THEN CAST('-inf' AS DOUBLE) END AS step_hours
  FROM steps
), planned AS (
  SELECT material, operation, coalesce(sum(step_hours), 0) AS planned FROM valued
  WHERE material IS NOT NULL AND operation IS NOT NULL GROUP BY 1, 2
), orders AS (
  SELECT material, count(*) AS orders FROM trends GROUP BY material
), op_hours AS (
  SELECT work_order, CAST(trunc(TRY_CAST(operation AS DOUBLE)) AS BIGINT) AS operation,
         coalesce(sum(hours_worked), 0) AS hours
  FROM cleaned WHERE work_order IS NOT NULL AND TRY_CAST(operation AS DOUBLE) IS NOT NULL GROUP BY 1, 2
), per_unit AS (
  SELECT t.material, h.operation, sum(h.hours / t.operation_qty) AS per_unit
  FROM trends t JOIN op_hours h ON t.work_order = h.work_order GROUP BY 1, 2
)
SELECT p.material, p.operation, p.planned, coalesce(u.per_unit, 0) / o.orders AS actual, o.orders
FROM planned p JOIN orders o ON p.material = o.material
LEFT JOIN per_unit u ON u.material = p.material AND u.operation = p.operation

-- What finished orders earn at planned labor cost against what was booked on them; NULL material: the period's total.
WITH trends AS (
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
  SELECT *, hours_worked / operation_qty AS hours_per_unit FROM groups
  WHERE operation_qty <> 0
), best AS (
  SELECT work_order, arg_max(material, (material, operation_qty)) AS material,
         arg_max(operation_qty, (material, operation_qty)) AS operation_qty,
         arg_max(hours_worked, (material, operation_qty)) AS hours_worked,
         arg_max(hours_per_unit, (material, operation_qty)) AS hours_per_unit
  FROM usable GROUP BY work_order
), periods AS (
  SELECT work_order, arg_max_null(fiscal_period, row_seq) AS fiscal_period FROM cleaned GROUP BY work_order
)
SELECT p.fiscal_period, p.work_order, b.material, b.operation_qty, b.hours_worked, b.hours_per_unit
FROM periods p LEFT JOIN best b ON p.work_order IS NOT DISTINCT FROM b.work_order
WHERE regexp_matches(p.fiscal_period, '\s\d{2}') AND regexp_matches(p.fiscal_period, '\s\d{4}')
), rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
), overhead AS (
  SELECT activity_key FROM rates GROUP BY activity_key HAVING bool_and(rate IS NOT DISTINCT FROM 0)
), cleaned AS (
  SELECT l.* FROM labor_bookings l
  WHERE l.material IS DISTINCT FROM '#' AND l.work_order IS DISTINCT FROM '#'
    AND NOT EXISTS (SELECT 1 FROM overhead o WHERE o.activity_key IS NOT DISTINCT FROM l.activity_key)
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
), hours AS (
  SELECT activity_key, coalesce(sum(labor_cost), 0) + coalesce(sum(overhead_cost), 0) AS cost,
         coalesce(sum(hours_worked), 0) AS hours
  FROM labor_bookings GROUP BY activity_key
), step_costs AS (
  SELECT v.material, v.operation, max(CASE WHEN isfinite(v.step_hours) THEN v.step_hours * CASE WHEN h.hours > 0
           THEN h.cost / h.hours ELSE (SELECT sum(cost) / sum(hours) FROM hours) END END) AS cost
  FROM valued v LEFT JOIN hours h ON v.activity_key = h.activity_key
  WHERE v.material IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM overhead o WHERE o.activity_key IS NOT DISTINCT FROM v.activity_key)
  GROUP BY v.material, v.operation
), labor_costs AS (
  SELECT material, sum(cost) AS cost FROM step_costs WHERE cost IS NOT NULL GROUP BY material
), booked AS (
  SELECT work_order, material, coalesce(sum(labor_cost), 0) + coalesce(sum(overhead_cost), 0) AS booked
  FROM labor_bookings GROUP BY work_order, material
)
SELECT t.fiscal_period, t.material, count(*) AS orders, sum(coalesce(t.operation_qty * c.cost, 0)) AS earned,
       sum(coalesce(b.booked, 0)) AS booked, sum(coalesce(t.operation_qty * c.cost, 0)) - sum(coalesce(b.booked, 0)) AS profit
FROM trends t LEFT JOIN labor_costs c ON t.material = c.material
LEFT JOIN booked b ON t.work_order = b.work_order AND t.material = b.material
WHERE t.hours_per_unit IS NOT NULL
GROUP BY GROUPING SETS ((t.fiscal_period, t.material), (t.fiscal_period))

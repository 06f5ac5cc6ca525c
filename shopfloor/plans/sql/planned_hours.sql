-- Planned hours per unit per routed material, overhead steps skipped.
WITH rates AS (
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
)
SELECT v.material, coalesce(sum(v.step_hours), 0) AS planned_hours_per_unit
FROM valued v LEFT JOIN rates r ON v.activity_key IS NOT DISTINCT FROM r.activity_key
WHERE r.rate IS DISTINCT FROM 0 AND v.material IS NOT NULL
GROUP BY v.material

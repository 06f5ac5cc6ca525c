-- Hours booked per work center and month, beside the hours that planned work orders need there.
WITH rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
), qty AS (
  SELECT l.material, avg(l.operation_qty) AS mean_qty
  FROM labor_bookings l LEFT JOIN rates r ON l.activity_key IS NOT DISTINCT FROM r.activity_key
  WHERE l.material <> '#' AND l.work_order IS DISTINCT FROM '#' AND r.rate IS DISTINCT FROM 0
  GROUP BY l.material
), steps AS (
  SELECT s.material, s.operation,
         max((s.setup + CASE WHEN s.run_unit = 'H' THEN s.labor_run ELSE s.labor_run / 60 END)
             / nullif(coalesce(q.mean_qty, s.base_qty), 0)) AS step_hours
  FROM routing_steps s LEFT JOIN qty q ON s.material = q.material
  WHERE s.setup_unit IS DISTINCT FROM '#'
  GROUP BY s.material, s.operation
), planned AS (
  SELECT strftime(o.planned_start, '%m %y') AS month_label, c.work_center,
         sum(o.order_qty * s.step_hours) AS hours
  FROM work_orders o
  JOIN steps s ON o.material = s.material
  JOIN planned_work_centers c ON c.material = s.material AND CAST(c.operation AS BIGINT) = s.operation
  WHERE o.order_qty > 0 AND o.planned_start IS NOT NULL AND s.step_hours IS NOT NULL
    AND c.work_center IS NOT NULL
  GROUP BY ALL
), booked AS (
  SELECT nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') || ' '
         || nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), '') AS month_label,
         work_center, coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS hours
  FROM labor_bookings
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
    AND activity_key IS DISTINCT FROM '#' AND work_center IS NOT NULL
  GROUP BY ALL HAVING month_label IS NOT NULL
), both_sides AS (
  SELECT month_label, work_center, coalesce(CAST(round_even(b.hours, 2) AS DOUBLE), 0) AS booked_hours,
         coalesce(p.hours, 0) AS planned_hours
  FROM booked b FULL JOIN planned p USING (month_label, work_center)
)
SELECT *, booked_hours / nullif(planned_hours, 0) AS load_ratio FROM both_sides

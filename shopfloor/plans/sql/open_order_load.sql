-- Hours still to be worked on open work orders, per due month and planned work center.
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
), booked AS (
  SELECT work_order, max(CAST(trunc(TRY_CAST(operation AS DOUBLE)) AS BIGINT)) AS last_operation
  FROM labor_bookings GROUP BY work_order
)
SELECT strftime(o.due_date, '%m %y') AS month_label, c.work_center, count(DISTINCT o.work_order) AS orders,
       sum(o.order_qty * s.step_hours) AS open_hours
FROM work_orders o JOIN steps s ON o.material = s.material
LEFT JOIN booked b ON o.work_order = b.work_order
LEFT JOIN planned_work_centers c ON c.material = s.material AND CAST(c.operation AS BIGINT) = s.operation
WHERE o.order_qty > 0 AND o.work_order <> '#' AND s.step_hours IS NOT NULL
  AND (b.last_operation IS NULL OR s.operation > b.last_operation)
GROUP BY 1, 2

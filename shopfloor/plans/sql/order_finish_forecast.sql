-- Expected finish date of each open work order from the typical days of its open operations.
WITH days AS (
WITH step_days AS (
  WITH usable AS (
    SELECT * FROM labor_bookings
    WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
      AND activity_key IS DISTINCT FROM '#' AND end_date IS NOT NULL
  ), recent AS (
    SELECT * FROM usable WHERE end_date > (SELECT max(end_date) FROM usable) - INTERVAL 210 DAY
  ), groups AS (
    SELECT material, work_order, activity_key, operation, min(end_date) AS first_end, max(end_date) AS last_end
    FROM recent
    WHERE material IS NOT NULL AND work_order IS NOT NULL AND activity_key IS NOT NULL AND operation IS NOT NULL
    GROUP BY ALL
  ), ordered AS (
    SELECT *, lag(last_end) OVER (PARTITION BY work_order
                ORDER BY CAST(CAST(operation AS DOUBLE) AS BIGINT), material, activity_key, operation) AS prev_end
    FROM groups
  )
  SELECT material, work_order, activity_key, operation,
         greatest(CAST(floor(epoch_us(last_end - first_end) / 86400000000.0) AS BIGINT), 1) AS process_days,
         greatest(coalesce(CAST(floor(epoch_us(first_end - prev_end) / 86400000000.0) AS BIGINT), 0), 0) AS wait_days
  FROM ordered
), averages AS (
  SELECT material, activity_key, CAST(CAST(operation AS DOUBLE) AS BIGINT) AS operation,
         avg(process_days) AS process_avg, avg(wait_days) AS wait_avg, count(*) AS orders
  FROM step_days GROUP BY 1, 2, 3
), matched AS (
  SELECT a.material, a.activity_key || '(' || CAST(a.operation AS VARCHAR) || ')' AS step_label, a.operation,
         CAST(trunc(a.process_avg) AS BIGINT) AS p, CAST(trunc(a.wait_avg) AS BIGINT) AS w
  FROM averages a JOIN (SELECT DISTINCT material, operation FROM routing_steps) r
    ON a.material = r.material AND a.operation = r.operation
)
SELECT material, step_label, operation, 'PROCESS DAYS' AS measure, p AS days FROM matched
UNION ALL
SELECT material, step_label, operation, 'WAIT DAYS', w FROM matched
), typical AS (
  SELECT material, operation, max(days) AS days
  FROM (SELECT material, operation, step_label, sum(days) AS days FROM days GROUP BY ALL) GROUP BY ALL
), booked AS (
  SELECT work_order, max(CAST(trunc(TRY_CAST(operation AS DOUBLE)) AS BIGINT)) AS last_operation
  FROM labor_bookings GROUP BY work_order
), today AS (
  SELECT CAST(max(end_date) AS DATE) AS today FROM labor_bookings
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#' AND activity_key IS DISTINCT FROM '#'
), open_orders AS (
  SELECT o.work_order, o.material, o.due_date, count(*) AS open_operations,
         count(*) FILTER (t.days IS NULL) AS unknown_operations, coalesce(sum(t.days), 0) AS days,
         any_value(CASE WHEN b.work_order IS NULL THEN greatest(today, o.planned_start) ELSE today END) AS start
  FROM work_orders o CROSS JOIN today
  JOIN (SELECT DISTINCT material, operation FROM routing_steps) r ON o.material = r.material
  LEFT JOIN booked b ON o.work_order = b.work_order
  LEFT JOIN typical t ON t.material = r.material AND t.operation = r.operation
  WHERE o.work_order <> '#' AND (b.last_operation IS NULL OR r.operation > b.last_operation)
  GROUP BY ALL
)
SELECT work_order, material, open_operations, unknown_operations, start + CAST(days AS INTEGER) AS expected_finish, due_date,
       (start + CAST(days AS INTEGER)) - due_date AS days_late
FROM open_orders

-- Total typical process and wait days over each material's routed steps.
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
), steps AS (
  SELECT material, step_label, 'PROCESS DAYS' AS measure, p AS days FROM matched
  UNION ALL
  SELECT material, step_label, 'WAIT DAYS', w FROM matched
)
SELECT material, sum(days) FILTER (WHERE measure = 'PROCESS DAYS') AS process_days,
       sum(days) FILTER (WHERE measure = 'WAIT DAYS') AS wait_days, sum(days) AS total_days,
       count(DISTINCT step_label) AS steps
FROM steps GROUP BY material

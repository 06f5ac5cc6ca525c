-- Per work order and operation: first and last end, process days and wait days.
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
SELECT material, work_order, activity_key, operation, first_end, last_end,
       greatest(CAST(floor(epoch_us(last_end - first_end) / 86400000000.0) AS BIGINT), 1) AS process_days,
       greatest(coalesce(CAST(floor(epoch_us(first_end - prev_end) / 86400000000.0) AS BIGINT), 0), 0) AS wait_days
FROM ordered

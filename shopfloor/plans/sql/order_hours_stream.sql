-- Booked hours per (material, work order) over cleaned bookings, overhead excluded.
WITH rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
), cleaned AS (
  SELECT l.* FROM labor_bookings l
  LEFT JOIN rates r ON l.activity_key IS NOT DISTINCT FROM r.activity_key
  WHERE l.material IS DISTINCT FROM '#' AND l.work_order IS DISTINCT FROM '#'
    AND r.rate IS DISTINCT FROM 0
)
SELECT material, work_order, count(*) AS bookings,
       CAST(coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS DOUBLE) AS hours,
       max(row_seq) AS last_row_seq
FROM cleaned WHERE material IS NOT NULL AND work_order IS NOT NULL
GROUP BY material, work_order

-- Whole days from a work order's first to its last booking end.
SELECT material, work_order, min(end_date) AS first_end, max(end_date) AS last_end,
       CAST(floor(epoch_us(max(end_date) - min(end_date)) / 86400000000.0) AS BIGINT) AS lead_days,
       count(DISTINCT operation) AS operations, count(*) AS bookings
FROM labor_bookings
WHERE material IS NOT NULL AND material <> '#' AND work_order IS NOT NULL AND work_order <> '#'
  AND end_date IS NOT NULL
GROUP BY material, work_order

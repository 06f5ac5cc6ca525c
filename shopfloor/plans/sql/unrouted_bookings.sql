-- Booked (material, operation) pairs without a routing step.
WITH booked AS (
  SELECT material, CAST(operation AS BIGINT) AS operation, hours_worked FROM labor_bookings
  WHERE material IS NOT NULL AND material <> '#' AND work_order IS NOT NULL AND work_order <> '#'
    AND activity_key IS NOT NULL AND activity_key <> '#' AND regexp_full_match(operation, '[0-9]+')
)
SELECT b.material, b.operation, count(*) AS bookings,
       CAST(coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS DOUBLE) AS hours
FROM booked b
WHERE NOT EXISTS (SELECT 1 FROM routing_steps r WHERE r.material = b.material AND r.operation = b.operation)
GROUP BY 1, 2

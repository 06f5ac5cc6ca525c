-- Work orders booked with two or more different operation quantities.
SELECT work_order, count(DISTINCT operation_qty) AS quantities, min(operation_qty) AS min_qty,
       max(operation_qty) AS max_qty, count(*) AS bookings
FROM labor_bookings
WHERE material IS NOT NULL AND material <> '#' AND work_order IS NOT NULL AND work_order <> '#'
GROUP BY work_order HAVING count(DISTINCT operation_qty) >= 2

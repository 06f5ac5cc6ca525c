-- Planned against actual lead time of each work order, and its days late.
WITH booked AS (
  SELECT work_order, CAST(min(end_date) AS DATE) AS first_day, CAST(max(end_date) AS DATE) AS last_day
  FROM labor_bookings WHERE end_date IS NOT NULL GROUP BY work_order
)
SELECT o.work_order, o.material, o.due_date, b.first_day, b.last_day,
       CAST(o.due_date - o.planned_start AS INTEGER) AS planned_days,
       CAST(b.last_day - b.first_day AS INTEGER) AS actual_days, CAST(b.last_day - o.due_date AS INTEGER) AS days_late
FROM work_orders o LEFT JOIN booked b USING (work_order)
WHERE o.due_date IS NOT NULL AND o.work_order <> '#'

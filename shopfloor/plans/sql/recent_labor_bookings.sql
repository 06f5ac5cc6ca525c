-- Usable bookings inside the 210-day window ending at the latest usable end date.
WITH usable AS (
  SELECT * FROM labor_bookings
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
    AND activity_key IS DISTINCT FROM '#' AND end_date IS NOT NULL
), cut AS (SELECT max(end_date) - INTERVAL 210 DAY AS cutoff FROM usable)
SELECT row_seq, end_date, cutoff FROM usable, cut WHERE end_date > cutoff

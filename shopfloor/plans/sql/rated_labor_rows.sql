-- Bookings paired with their burden-rate rows, zero-rate pairs removed.
WITH rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
)
SELECT l.row_seq, r.work_center AS rate_work_center, r.rate
FROM labor_bookings l LEFT JOIN rates r ON l.activity_key IS NOT DISTINCT FROM r.activity_key
WHERE r.rate IS DISTINCT FROM 0

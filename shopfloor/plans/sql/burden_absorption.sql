-- Overhead absorbed at burden rates per work center and fiscal month, against the overhead cost booked.
WITH rates AS (
  SELECT activity_key, max(CAST(rate AS DECIMAL(12, 4))) AS rate FROM burden_rates GROUP BY 1
), booked AS (
  SELECT nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') || ' ' ||
         nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), '') AS month_label, work_center,
         coalesce(CAST(hours_worked AS DECIMAL(12, 4)) * coalesce(rate, 0), 0) AS absorbed,
         coalesce(CAST(overhead_cost AS DECIMAL(24, 8)), 0) AS overhead_cost
  FROM labor_bookings LEFT JOIN rates USING (activity_key)
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
    AND activity_key IS DISTINCT FROM '#' AND work_center IS NOT NULL
)
SELECT month_label, work_center, CAST(round_even(sum(absorbed), 2) AS DOUBLE) AS absorbed,
       CAST(round_even(sum(overhead_cost), 2) AS DOUBLE) AS overhead_cost,
       CAST(round_even(sum(absorbed) - sum(overhead_cost), 2) AS DOUBLE) AS difference
FROM booked WHERE month_label IS NOT NULL GROUP BY 1, 2

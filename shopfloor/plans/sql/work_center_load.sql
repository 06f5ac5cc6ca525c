-- Monthly hours per work center beside its average month, one row per (work center, rate) pair.
WITH booked AS (
  SELECT nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS month_text,
         nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), '') AS year_text,
         work_center, hours_worked
  FROM labor_bookings
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
    AND activity_key IS DISTINCT FROM '#'
), monthly AS (
  SELECT year_text, month_text, work_center,
         coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS hours
  FROM booked
  WHERE month_text IS NOT NULL AND year_text IS NOT NULL AND work_center IS NOT NULL
  GROUP BY year_text, month_text, work_center
), with_mean AS (
  SELECT *, avg(hours) OVER (PARTITION BY work_center) AS mean_hours FROM monthly
), pairs AS (
  SELECT DISTINCT work_center, rate FROM burden_rates
)
SELECT month_text || ' ' || year_text AS month_label, m.work_center,
       CAST(round_even(hours, 2) AS DOUBLE) AS hours_worked,
       CAST(round_even(CAST(mean_hours AS DECIMAL(38, 9)), 2) AS DOUBLE) AS monthly_avg_hours
FROM with_mean m JOIN pairs p ON m.work_center = p.work_center

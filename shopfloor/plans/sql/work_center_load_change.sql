-- Month-over-month change in hours per work center.
WITH booked AS (
  SELECT nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS month_text,
         nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), '') AS year_text, work_center, hours_worked
  FROM labor_bookings
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
    AND activity_key IS DISTINCT FROM '#'
), monthly AS (
  SELECT year_text, month_text, work_center,
         CAST(round_even(coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0), 2) AS DOUBLE) AS hours
  FROM booked
  WHERE month_text IS NOT NULL AND year_text IS NOT NULL AND work_center IS NOT NULL
  GROUP BY 1, 2, 3
), lagged AS (
  SELECT *, lag(hours) OVER (PARTITION BY work_center
                             ORDER BY CAST(year_text AS INTEGER), CAST(month_text AS INTEGER)) AS previous_hours
  FROM monthly
)
SELECT month_text || ' ' || year_text AS month_label, work_center, hours, previous_hours,
       CASE WHEN previous_hours <> 0
            THEN round_even((hours - previous_hours) / previous_hours * 100, 0) / 100 END AS change
FROM lagged

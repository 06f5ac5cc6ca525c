-- Hours, labor cost and overhead cost per work center and fiscal month.
WITH booked AS (
  SELECT nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS month_text,
         nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), '') AS year_text, *
  FROM labor_bookings
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
    AND activity_key IS DISTINCT FROM '#'
)
SELECT month_text || ' ' || year_text AS month_label, work_center,
       CAST(round_even(coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0), 2) AS DOUBLE) AS hours,
       CAST(round_even(coalesce(sum(CAST(labor_cost AS DECIMAL(24, 6))), 0), 2) AS DOUBLE) AS labor_cost,
       CAST(round_even(coalesce(sum(CAST(overhead_cost AS DECIMAL(24, 6))), 0), 2) AS DOUBLE) AS overhead_cost,
       count(*) AS bookings
FROM booked
WHERE month_text IS NOT NULL AND year_text IS NOT NULL AND work_center IS NOT NULL
GROUP BY 1, 2

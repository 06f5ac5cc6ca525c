-- The three work centers with the most booked hours in each fiscal month.
WITH booked AS (
  SELECT nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS month_text,
         nullif(regexp_extract(fiscal_period, '(\d{2})$', 1), '') AS year_text, work_center, hours_worked
  FROM labor_bookings
  WHERE material IS DISTINCT FROM '#' AND work_order IS DISTINCT FROM '#'
    AND activity_key IS DISTINCT FROM '#'
), monthly AS (
  SELECT month_text || ' ' || year_text AS month_label, work_center,
         coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS hours
  FROM booked
  WHERE month_text IS NOT NULL AND year_text IS NOT NULL AND work_center IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month_label ORDER BY hours DESC, work_center) AS rnk
  FROM monthly
)
SELECT month_label, CAST(rnk AS INTEGER) AS rank, work_center, CAST(round_even(hours, 2) AS DOUBLE) AS hours
FROM ranked WHERE rnk <= 3

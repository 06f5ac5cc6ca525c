-- How many raw bookings fail each check.
WITH parsed AS (
  SELECT *, CAST(nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS INTEGER) AS m
  FROM labor_bookings
)
SELECT * FROM (
  SELECT 'material_marker' AS "check", count(*) FILTER (WHERE material = '#') AS rows FROM parsed
  UNION ALL SELECT 'material_null', count(*) FILTER (WHERE material IS NULL) FROM parsed
  UNION ALL SELECT 'work_order_marker', count(*) FILTER (WHERE work_order = '#') FROM parsed
  UNION ALL SELECT 'activity_marker', count(*) FILTER (WHERE activity_key = '#') FROM parsed
  UNION ALL SELECT 'end_date_null', count(*) FILTER (WHERE end_date IS NULL) FROM parsed
  UNION ALL SELECT 'period_no_month', count(*) FILTER (WHERE m IS NULL) FROM parsed
  UNION ALL SELECT 'period_special_month', count(*) FILTER (WHERE m IS NOT NULL AND (m < 1 OR m > 12)) FROM parsed
  UNION ALL SELECT 'zero_quantity', count(*) FILTER (WHERE operation_qty = 0) FROM parsed
  UNION ALL SELECT 'negative_hours', count(*) FILTER (WHERE hours_worked < 0) FROM parsed
)

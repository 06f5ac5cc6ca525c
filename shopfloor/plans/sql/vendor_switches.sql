-- Periods in which a material's vendor differs from its vendor in the previous period bought.
WITH rows AS (
  SELECT *, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
  FROM vendor_history WHERE material IS NOT NULL AND regexp_full_match(period_key, '[0-9]+')
), per_period AS (
  SELECT material, period_key, y, p, arg_min_null(vendor, row_seq) AS vendor FROM rows GROUP BY 1, 2, 3, 4
), lagged AS (
  SELECT *, lag(vendor) OVER w AS previous_vendor, lag(1) OVER w AS has_previous FROM per_period
  WINDOW w AS (PARTITION BY material ORDER BY y, p, period_key)
)
SELECT material, period_key, vendor, previous_vendor FROM lagged
WHERE has_previous IS NOT NULL AND vendor IS DISTINCT FROM previous_vendor

-- Newest vendor row per material over all periods, newest by year, then period, then first row.
WITH rows AS (
  SELECT *, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
  FROM vendor_history WHERE regexp_full_match(period_key, '[0-9]+')
)
SELECT material, arg_min_null(period_key, (-y, -p, row_seq)) AS period_key,
       arg_min_null(vendor, (-y, -p, row_seq)) AS vendor
FROM rows GROUP BY material

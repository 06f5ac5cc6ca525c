-- Vendor of each material's most recent purchase within the ten oldest purchase periods.
WITH keys AS (
  SELECT DISTINCT period_key, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
  FROM purchase_history WHERE regexp_full_match(period_key, '[0-9]+')
), chosen_keys AS (
  SELECT period_key FROM keys ORDER BY y, p, period_key LIMIT 10
), rows AS (
  SELECT *, CAST(right(period_key, 4) AS INTEGER) AS y, CAST(left(period_key, 2) AS INTEGER) AS p
  FROM vendor_history WHERE period_key IN (SELECT period_key FROM chosen_keys)
), chosen AS (
  SELECT material, arg_min_null(vendor, (-y, -p, row_seq)) AS vendor FROM rows GROUP BY material
), listed AS (
  SELECT material FROM frame_parts UNION SELECT material FROM excluded_parts
)
SELECT material, vendor FROM chosen c
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.material IS NOT DISTINCT FROM c.material)

-- Mean outside-service price per vendor for the same material and operation, cheapest first.
WITH offers AS (
  SELECT material, CAST(trunc(TRY_CAST(operation AS DOUBLE)) AS BIGINT) AS operation, trim(vendor) AS vendor,
         CAST(po_price AS DECIMAL(24, 6)) AS price
  FROM outside_orders
  WHERE po_amount IS NOT NULL AND NOT coalesce(contains(description, 'QN'), false)
    AND regexp_matches(fiscal_period, '\b(\d{2})\b') AND po_price > 0 AND material <> '#'
    AND vendor IS NOT NULL AND NOT contains(operation, 'Not')
), means AS (
  SELECT material, operation, min(vendor) AS vendor, count(*) AS lines,
         CAST(sum(price) * 1000000 AS HUGEINT) AS n, count(*) * 10000 AS d
  FROM offers GROUP BY material, operation, lower(vendor)
), rounded AS (
  SELECT material, operation, vendor, lines,
         (n // d + CASE WHEN 2 * (n % d) > d OR 2 * (n % d) = d AND (n // d) % 2 = 1 THEN 1 ELSE 0 END) / 100 AS mean_price
  FROM means
)
SELECT *, CAST(rank() OVER (PARTITION BY material, operation ORDER BY mean_price) AS INTEGER) AS price_rank FROM rounded

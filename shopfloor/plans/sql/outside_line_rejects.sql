-- Outside-order lines per first reason they are left out of the cost trend.
WITH p AS (
  SELECT *, CAST(nullif(regexp_extract(fiscal_period, '\b(\d{2})\b', 1), '') AS INTEGER) AS m FROM outside_orders
)
SELECT CASE WHEN po_amount IS NULL THEN 'no_amount'
            WHEN coalesce(contains(description, 'QN'), false) THEN 'quality'
            WHEN m IS NULL THEN 'no_month'
            WHEN m NOT BETWEEN 1 AND 12 THEN 'special_month'
            WHEN coalesce(contains(operation, 'Not'), false) THEN 'not_assigned_operation'
            WHEN operation IS NULL THEN 'no_operation'
            ELSE 'kept' END AS reason, count(*) AS lines
FROM p GROUP BY 1

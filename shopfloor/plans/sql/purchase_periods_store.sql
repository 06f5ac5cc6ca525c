-- Rows per stored period partition of purchase and vendor history.
SELECT 'purchase_history/' || period_key AS table_name, count(*) AS row_count FROM purchase_history GROUP BY period_key
UNION ALL
SELECT 'vendor_history/' || period_key, count(*) FROM vendor_history GROUP BY period_key

-- Purchase-order lines that occur more than once.
SELECT po_number, po_item, fiscal_period, material, operation, description, vendor, po_qty, po_amount,
       po_price, count(*) AS copies
FROM outside_orders GROUP BY ALL HAVING count(*) >= 2

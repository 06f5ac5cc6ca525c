-- Each distinct outside-order line once.
SELECT DISTINCT po_number, po_item, fiscal_period, material, operation, description, vendor, po_qty,
       po_amount, po_price
FROM outside_orders

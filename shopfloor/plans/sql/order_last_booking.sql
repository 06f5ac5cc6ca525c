-- Each work order's last booking in export order.
SELECT work_order, max(row_seq) AS row_seq, arg_max_null(fiscal_period, row_seq) AS fiscal_period,
       arg_max_null(end_date, row_seq) AS end_date
FROM labor_bookings GROUP BY work_order

WITH cells (source, column_name, text) AS (
    SELECT 'order_lines', 'order_date_dateorders', order_date_dateorders FROM order_lines
    UNION ALL SELECT 'order_lines', 'shipping_date_dateorders', shipping_date_dateorders FROM order_lines
    UNION ALL SELECT 'order_returns', 'return_date', return_date FROM order_returns
    UNION ALL SELECT 'customer_complaints', 'complaint_date', complaint_date FROM customer_complaints
    UNION ALL SELECT 'store_regions', 'open_date', open_date FROM store_regions
)
SELECT source, column_name, regexp_replace(text, '\d', '9', 'g') AS shape, count(*) AS row_count, min(text) AS example
FROM cells
JOIN parsed_times ON time_text = text
WHERE moment IS NULL
GROUP BY ALL

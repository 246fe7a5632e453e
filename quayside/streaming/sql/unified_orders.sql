SELECT
    order_id, if(order_id IN (SELECT order_id FROM streamed_orders), 'both', 'file') AS seen_in,
    order_customer_id AS customer_id, order_status, order_region, sales, order_date
FROM first_lines
WHERE order_id IS NOT NULL
UNION ALL
SELECT order_id, 'topic', customer_id, order_status, order_region, sales, order_date
FROM streamed_orders
ANTI JOIN order_lines USING (order_id)

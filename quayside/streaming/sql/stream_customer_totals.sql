SELECT
    customer_id, count(*) AS total_orders, sum(sales) AS sales_total, avg(sales) AS avg_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM streamed_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id

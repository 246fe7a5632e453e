SELECT *
FROM stg_customers
LEFT JOIN (
    SELECT
        customer_id, count(order_id) AS total_orders, sum(order_value_usd) AS lifetime_value_usd,
        avg(order_value_usd) AS avg_order_value_usd, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM stg_orders
    GROUP BY customer_id
) USING (customer_id)

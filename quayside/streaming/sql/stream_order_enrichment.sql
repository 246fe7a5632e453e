WITH customers AS (
    SELECT
        order_customer_id AS customer_id, count(*) AS customer_orders, sum(sales) AS lifetime_sales,
        last(customer_segment ORDER BY line_no) AS customer_segment
    FROM first_lines
    WHERE order_id IS NOT NULL
    GROUP BY order_customer_id
)
SELECT
    topic_partition, topic_offset, order_id, customer_id, sales, sales * coalesce(gbp, 0.79) AS order_value_gbp,
    sales * coalesce(eur, 0.92) AS order_value_eur, customer_orders, lifetime_sales, customer_segment
FROM decoded_messages
LEFT JOIN day_rates ON run_date = sent_at::DATE
LEFT JOIN customers USING (customer_id)

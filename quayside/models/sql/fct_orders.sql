SELECT stg_orders.* EXCLUDE (order_state, benefit_per_order, processed_at), customer_segment, lifetime_value_usd
FROM stg_orders
LEFT JOIN dim_customers USING (customer_id)

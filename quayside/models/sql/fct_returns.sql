-- The rate goes through text so that it is rounded as it is written, not as it is stored in binary.
SELECT
    stg_order_returns.* EXCLUDE (processed_at), customer_id, order_value_usd, order_country, order_region,
    round((refund_amount / nullif(order_value_usd, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS refund_rate_pct
FROM stg_order_returns
LEFT JOIN stg_orders USING (order_id)

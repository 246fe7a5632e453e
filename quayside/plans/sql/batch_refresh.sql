SELECT
    'dim_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS key_count,
    sum(lifetime_value_usd) AS control_total
FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_id), NULL FROM dim_products
UNION ALL SELECT 'dim_stores', count(*), count(DISTINCT store_id), NULL FROM dim_stores
UNION ALL SELECT 'dim_dates', count(*), count(DISTINCT date_id), NULL FROM default_calendar
UNION ALL SELECT 'fct_orders', count(*), count(DISTINCT order_id), sum(order_value_gbp) FROM fct_orders
UNION ALL SELECT 'fct_returns', count(*), count(DISTINCT return_id), sum(refund_amount) FROM fct_returns
UNION ALL SELECT 'fct_shipping_performance', count(*), count(DISTINCT order_id), sum(shipping_delay_days)
FROM fct_shipping_performance
UNION ALL SELECT 'customer_history', count(DISTINCT customer_id), count(DISTINCT customer_id), NULL FROM dim_customers
UNION ALL SELECT 'product_history', count(DISTINCT product_id), count(DISTINCT product_id), NULL FROM dim_products

WITH tested (model, column_name, value) AS (
    SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'dim_stores', 'store_id', store_id FROM dim_stores
    UNION ALL SELECT 'fct_orders', 'order_id', order_id FROM fct_orders
    UNION ALL SELECT 'fct_orders', 'order_date', order_date::DATE::VARCHAR FROM fct_orders
    UNION ALL SELECT 'fct_returns', 'order_id', order_id FROM fct_returns
    UNION ALL SELECT 'stg_customer_complaints', 'customer_id', customer_id FROM stg_customer_complaints
), targets (model, value) AS (
    SELECT 'fct_orders', date_id::VARCHAR FROM default_calendar
    UNION SELECT 'fct_returns', order_id FROM stg_orders
    UNION SELECT 'stg_customer_complaints', customer_id FROM dim_customers
), judged AS (
    SELECT
        tested.*,
        count(tested.value) OVER (PARTITION BY model, column_name, tested.value) AS copies,
        targets.value IS NOT NULL AS is_known
    FROM tested
    LEFT JOIN targets USING (model, value)
), tests (model, column_name, test) AS (
    VALUES
        ('dim_customers', 'customer_id', 'unique'),
        ('dim_customers', 'customer_id', 'not_null'),
        ('dim_products', 'product_id', 'unique'),
        ('dim_products', 'product_id', 'not_null'),
        ('dim_stores', 'store_id', 'not_null'),
        ('fct_orders', 'order_id', 'unique'),
        ('fct_orders', 'order_id', 'not_null'),
        ('fct_orders', 'order_date', 'relationship'),
        ('fct_returns', 'order_id', 'relationship'),
        ('stg_customer_complaints', 'customer_id', 'relationship')
)
SELECT
    model, column_name, test, count(copies) AS row_count,
    count(*) FILTER (
        CASE test WHEN 'not_null' THEN copies = 0 WHEN 'unique' THEN copies > 1 ELSE copies > 0 AND NOT is_known END
    ) AS failing_rows,
    failing_rows = 0 AS success
FROM tests
LEFT JOIN judged USING (model, column_name)
GROUP BY model, column_name, test

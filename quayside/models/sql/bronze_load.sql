WITH cells AS (
    SELECT 'orders' AS table_name, to_json(dated) AS record
    FROM (SELECT * EXCLUDE (order_date, order_day, shipping_date, delay) FROM dated_lines) dated
    UNION ALL SELECT 'order_returns', to_json(order_returns) FROM order_returns
    UNION ALL SELECT 'customer_complaints', to_json(customer_complaints) FROM customer_complaints
    UNION ALL SELECT 'store_regions', to_json(store_regions) FROM store_regions
), described AS (
    SELECT 'orders' AS table_name, row_number() OVER () AS column_no, * FROM (DESCRIBE order_lines)
    UNION ALL SELECT 'order_returns', row_number() OVER (), * FROM (DESCRIBE order_returns)
    UNION ALL SELECT 'customer_complaints', row_number() OVER (), * FROM (DESCRIBE customer_complaints)
    UNION ALL SELECT 'store_regions', row_number() OVER (), * FROM (DESCRIBE store_regions)
)
SELECT
    table_name, coalesce(clean_name, described.column_name) AS column_name, described.column_no,
    count(record) AS row_count,
    count(record) - count(record ->> described.column_name) AS null_count,
    if(column_type = 'VARCHAR', coalesce(sum(length(record ->> described.column_name)), 0), NULL)::BIGINT AS text_length
FROM described
LEFT JOIN cells USING (table_name)
LEFT JOIN order_headers ON table_name = 'orders' AND lower(clean_name) = described.column_name
GROUP BY table_name, clean_name, described.column_name, described.column_no, column_type

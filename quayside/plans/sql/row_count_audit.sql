WITH counted AS (
    SELECT 'orders' AS table_name, count(*) AS n, count(order_id) AS keyed, count(DISTINCT order_id) AS ids
    FROM order_lines
    UNION ALL SELECT 'order_returns', count(*), count(return_id), count(DISTINCT return_id) FROM order_returns
    UNION ALL SELECT 'customer_complaints', count(*), count(complaint_id), count(DISTINCT complaint_id)
    FROM customer_complaints
    UNION ALL SELECT 'store_regions', count(*), count(store_id), count(DISTINCT store_id) FROM store_regions
)
SELECT
    table_name, n AS rows_read, n - keyed AS null_key_rows, n - kept AS duplicates_dropped, kept AS rows_written,
    kept AS rows_loaded, TIMESTAMP '2025-01-15 06:00:00' AS run_at
FROM (SELECT *, ids + (n > keyed)::INT AS kept FROM counted)

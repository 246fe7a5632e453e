WITH feeds AS (
    SELECT 'orders' AS source, count(*) AS row_count FROM order_lines
    UNION ALL SELECT 'returns', count(*) FROM order_returns
    UNION ALL SELECT 'complaints', count(*) FROM customer_complaints
    UNION ALL SELECT 'store_regions', count(*) FROM store_regions
)
SELECT source, if(row_count > 0, 'landed', 'skipped') AS status, row_count, NULL::VARCHAR AS error FROM feeds
UNION ALL
SELECT
    'exchange_rates',
    if(count(*) > 0, 'landed', 'failed'),
    (SELECT count(*) FROM fx_daily_landing WHERE run_date = DATE '2025-01-15'),
    if(count(*) > 0, NULL, 'the rate service gave no valid document on 2025-01-15')
FROM day_documents
WHERE run_date = DATE '2025-01-15'

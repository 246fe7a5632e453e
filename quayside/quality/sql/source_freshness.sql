WITH records (source, day) AS (
    SELECT 'order_lines', file_date FROM order_lines
    UNION SELECT 'order_messages', sent_at::DATE FROM order_messages
    UNION SELECT 'order_returns', return_date FROM stg_order_returns
    UNION SELECT 'customer_complaints', complaint_date FROM stg_customer_complaints
    UNION SELECT 'rate_documents', run_date FROM day_documents
)
SELECT
    source, min(day) AS first_day, max(day) AS last_day, DATE '2025-01-15' - last_day AS days_behind,
    last_day - first_day + 1 - count(day) AS empty_days,
    28 - count(*) FILTER (day > DATE '2025-01-15' - 28) AS recent_empty_days
FROM unnest(['order_lines', 'order_messages', 'order_returns', 'customer_complaints', 'rate_documents']) feeds (source)
LEFT JOIN (SELECT * FROM records WHERE day <= DATE '2025-01-15') USING (source)
GROUP BY source

WITH records AS (
    SELECT
        'RAW_ORDERS' AS table_name, order_id AS record_id, order_date AS moment, is_weekend AS flag,
        order_year AS whole, order_value_gbp AS amount
    FROM silver_orders
    UNION ALL SELECT 'RAW_RETURNS', return_id, return_date, NULL, days_to_return, refund_amount FROM silver_returns
    UNION ALL SELECT 'RAW_COMPLAINTS', complaint_id, complaint_date, resolved, NULL, NULL FROM silver_complaints
    UNION ALL SELECT 'RAW_STORE_REGIONS', store_id, open_date, NULL, NULL, NULL FROM silver_stores
)
SELECT
    table_name, record_id, strftime(moment, '%Y-%m-%d %H:%M:%S') AS time_text,
    CASE flag WHEN true THEN 'True' WHEN false THEN 'False' END AS flag_text, whole::VARCHAR AS whole_text, amount
FROM records

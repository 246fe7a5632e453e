WITH published AS (
    SELECT *, if(file_date <= '2024-07-01', TIMESTAMP '2024-07-01 06:00:00', TIMESTAMP '2025-01-15 06:00:00') AS run_at
    FROM dated_lines
    WHERE file_date <= '2025-01-15'
), sequenced AS (
    SELECT *, row_number() OVER (ORDER BY run_at, line_no) - 1 AS message_no FROM published
)
SELECT
    message_no, message_no // 100 AS batch_no, order_id, order_item_id, order_city, order_date_dateorders, sales,
    run_at AS ingested_at
FROM sequenced
QUALIFY message_no = min(message_no) OVER (PARTITION BY batch_no, order_id)

WITH filed AS (
    SELECT * FROM dated_lines
    WHERE order_item_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY order_item_id)
), sent AS (
    SELECT * FROM decoded_messages
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY sent_at, topic_partition, topic_offset) = 1
)
SELECT
    if(line_no IS NULL, sent.order_date, filed.order_date)::DATE AS order_day,
    CASE
        WHEN sent_at IS NULL THEN 'file_only'
        WHEN line_no IS NULL THEN 'topic_only'
        WHEN filed.order_id IS DISTINCT FROM sent.order_id
            OR filed.order_status IS DISTINCT FROM sent.order_status
            OR filed.sales IS DISTINCT FROM sent.sales THEN 'different'
        ELSE 'same'
    END AS outcome,
    count(*) AS item_count, sum(filed.sales) AS file_sales, sum(sent.sales) AS topic_sales
FROM filed
FULL JOIN sent USING (order_item_id)
GROUP BY 1, 2

WITH errors AS (
    SELECT line_no, error_text, count(*) AS times FROM send_failures GROUP BY ALL
), failed AS (
    SELECT line_no, sum(times)::BIGINT AS failure_count, first(error_text ORDER BY times DESC, error_text) AS main_error
    FROM errors
    GROUP BY line_no
)
SELECT failed.*, if(file_date IS NULL, 'line_missing', 'republished') AS outcome, order_id, order_item_id, sales
FROM failed
LEFT JOIN dated_lines USING (line_no)

SELECT
    order_item_id, line_no, order_id, order_status, sales, min(run_at) OVER item AS inserted_at,
    run_at AS updated_at, count(*) OVER item AS times_seen
FROM delivered_lines
WHERE order_item_id IS NOT NULL
WINDOW item AS (PARTITION BY order_item_id)
QUALIFY line_no = max(line_no) OVER item

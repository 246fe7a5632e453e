-- A line item is its last line.
SELECT * FROM dated_lines
WHERE order_item_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY order_item_id)

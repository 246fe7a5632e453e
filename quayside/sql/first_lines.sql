-- An order is its first line; the lines without an order id count as one order.
SELECT * FROM dated_lines
QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)

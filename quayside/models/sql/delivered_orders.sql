-- The first line of each order within each run.
SELECT * FROM delivered_lines
QUALIFY line_no = min(line_no) OVER (PARTITION BY run_at, order_id)

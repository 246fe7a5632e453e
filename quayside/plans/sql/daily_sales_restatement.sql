WITH added AS (
    SELECT * FROM delivered_lines
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_at, line_no) = 1
)
SELECT
    order_day, count(*) AS order_count, sum(sales) AS sales_total, min(run_at)::DATE AS first_run,
    max(run_at)::DATE AS last_run, count(*) FILTER (run_at = opened_at) AS first_order_count,
    count(DISTINCT run_at) - 1 AS restatements
FROM (SELECT *, min(run_at) OVER (PARTITION BY order_day) AS opened_at FROM added)
WHERE order_day IS NOT NULL
GROUP BY order_day

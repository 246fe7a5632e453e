SELECT
    order_id, line_no, sales, order_date, sales * coalesce(gbp, 0.79) AS order_value_gbp,
    sales * coalesce(eur, 0.92) AS order_value_eur, run_at AS processed_at
FROM delivered_lines
LEFT JOIN day_rates ON run_date = run_at::DATE
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_at, line_no) = 1

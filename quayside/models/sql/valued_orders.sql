-- The whole silver table of orders.
SELECT
    first_lines.*,
    month(order_date) AS order_month,
    quarter(order_date) AS order_quarter,
    year(order_date) AS order_year,
    coalesce(isodow(order_date) >= 6, false) AS is_weekend,
    sales * coalesce(usd, 1) AS order_value_usd,
    sales * coalesce(gbp, 0.79) AS order_value_gbp,
    sales * coalesce(eur, 0.92) AS order_value_eur,
    TIMESTAMP '2025-01-15 06:00:00' AS processed_at
FROM first_lines
LEFT JOIN day_rates ON run_date = DATE '2025-01-15'

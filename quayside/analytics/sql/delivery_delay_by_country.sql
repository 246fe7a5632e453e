SELECT
    order_country, date_trunc('month', order_day)::DATE AS month_start, count(*) AS order_count,
    count(delay) AS measured_orders, count(*) FILTER (delay > 0) AS delayed_orders,
    delayed_orders / nullif(measured_orders, 0) AS delayed_share, avg(delay) AS avg_delay_days,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 9 + 9) // 10] AS p90_delay_days, max(delay) AS max_delay_days,
    count(*) FILTER (delivery_status = 'Shipping on time') / count(*) AS on_time_share
FROM first_lines
GROUP BY 1, 2

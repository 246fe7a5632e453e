WITH lags AS (
    SELECT date_trunc('month', order_day)::DATE AS month_start, file_date - order_day AS lag, sales
    FROM first_lines
    WHERE order_id IS NOT NULL AND order_day IS NOT NULL
)
SELECT
    month_start, count(*) AS order_count, count(*) FILTER (lag > 1) AS late_orders,
    late_orders / order_count AS late_share, sum(sales) FILTER (lag > 1) AS late_sales,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag_days, max(lag) AS max_lag_days
FROM lags
GROUP BY month_start

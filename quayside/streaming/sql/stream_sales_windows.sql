SELECT
    time_bucket(INTERVAL 15 MINUTE, order_date) AS window_start, order_region, count(*) AS order_count,
    sum(sales) AS sales_total, max(sales) AS max_sales
FROM streamed_orders
WHERE order_date IS NOT NULL
GROUP BY ALL

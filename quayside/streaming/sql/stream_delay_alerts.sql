SELECT
    (order_date::DATE - days_back::INT)::TIMESTAMP AS window_start, order_country, count(*) AS order_count,
    count(*) FILTER (delay > 0) AS delayed_orders, avg(delay) AS avg_delay_days,
    order_count >= 5 AND delayed_orders > order_count / 2 AS alert
FROM (SELECT *, unnest(range(7)) AS days_back FROM streamed_orders)
WHERE order_date IS NOT NULL AND delay IS NOT NULL
GROUP BY 1, 2

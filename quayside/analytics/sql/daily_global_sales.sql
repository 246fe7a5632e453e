WITH days AS (
    SELECT
        order_day, count(*) AS order_count, count(DISTINCT order_customer_id) AS customer_count,
        sum(order_value_usd) AS sales_usd, sum(order_value_gbp) AS sales_gbp, sum(order_value_eur) AS sales_eur
    FROM valued_orders
    GROUP BY order_day
)
SELECT
    *,
    (SELECT sum(sales_usd) FROM days WHERE order_day BETWEEN d.order_day - 6 AND d.order_day) AS sales_usd_7d,
    (SELECT sum(sales_usd) FROM days WHERE order_day BETWEEN date_trunc('month', d.order_day) AND d.order_day)
        AS sales_usd_month_to_date
FROM days d

WITH placed AS (
    SELECT
        order_customer_id, sales,
        date_trunc('month', min(order_day) OVER (PARTITION BY order_customer_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, order_day) AS months_since
    FROM first_lines
    WHERE order_day IS NOT NULL AND order_customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT order_customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT
    cohort_month, months_since, cohort_size, count(DISTINCT order_customer_id) AS active_customers,
    active_customers / cohort_size AS retention, coalesce(sum(sales), 0) AS sales_total,
    sum(sales_total) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM placed
JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3

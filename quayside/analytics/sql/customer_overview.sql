WITH events AS (
    SELECT order_customer_id AS customer_id, line_no, customer_segment, late_delivery_risk, sales
    FROM first_lines WHERE order_id IS NOT NULL
    UNION ALL BY NAME
    SELECT order_customer_id AS customer_id, return_id, refund_amount
    FROM silver_returns JOIN first_lines USING (order_id)
    UNION ALL BY NAME
    SELECT customer_id, resolved FROM silver_complaints
)
SELECT
    customer_id, last(customer_segment ORDER BY line_no NULLS FIRST) AS customer_segment,
    count(line_no) AS order_count, count(*) FILTER (late_delivery_risk = 1) AS late_orders,
    round(coalesce(sum(sales), 0), 2) AS sales_total, count(return_id) AS return_count,
    coalesce(sum(refund_amount), 0)::DOUBLE AS refund_total, round(sales_total - refund_total, 2) AS net_sales,
    count(resolved) AS complaint_count, count(*) FILTER (NOT resolved) AS open_complaints
FROM events
WHERE customer_id IS NOT NULL
GROUP BY customer_id

WITH events AS (
    SELECT order_date AS moment, true AS is_order, order_id IN (SELECT order_id FROM order_returns) AS came_back,
        NULL AS refund_amount
    FROM first_lines
    UNION ALL SELECT return_date, false, false, refund_amount FROM silver_returns
)
SELECT
    date_trunc('week', moment)::DATE AS week_start, count(*) FILTER (is_order) AS order_count,
    count(*) FILTER (NOT is_order) AS return_count, coalesce(sum(refund_amount), 0)::DOUBLE AS refund_total,
    return_count / nullif(order_count, 0) AS return_rate, count(*) FILTER (came_back) AS returned_orders,
    returned_orders / nullif(order_count, 0) AS returned_share
FROM events
WHERE moment IS NOT NULL
GROUP BY week_start

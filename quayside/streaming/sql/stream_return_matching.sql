SELECT
    return_id, order_id, order_date::DATE AS order_day, return_date::DATE AS return_day,
    return_day - order_day AS days_after_order, sales, refund_amount
FROM silver_returns
JOIN streamed_orders USING (order_id)
WHERE days_after_order BETWEEN 0 AND 30

SELECT
    category_name, lower(trim(return_reason, ' ')) AS reason, count(*) AS return_count,
    count(*) FILTER (late_delivery_risk = 1) AS after_late_delivery,
    coalesce(sum(refund_amount), 0)::DOUBLE AS refund_total,
    count(*) / sum(count(*)) OVER (PARTITION BY category_name) AS reason_share,
    avg(return_date::DATE - order_day) AS avg_days_after_order
FROM silver_returns
JOIN first_lines USING (order_id)
GROUP BY 1, 2

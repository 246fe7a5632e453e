SELECT DISTINCT
    return_id, order_id, moment AS return_date, return_reason, refund_amount,
    abs(floor((epoch_us(moment) - epoch_us(TIMESTAMP '2025-01-15 06:00:00')) / 86400e6))::BIGINT AS days_to_return,
    TIMESTAMP '2025-01-15 06:00:00' AS processed_at
FROM order_returns
LEFT JOIN parsed_times ON time_text = return_date

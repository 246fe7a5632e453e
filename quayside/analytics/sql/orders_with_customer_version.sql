SELECT
    order_id, order_customer_id AS customer_id, order_date, past.valid_from AS version_from,
    past.customer_segment AS segment_then, past.city AS city_then, past.country AS country_then,
    latest.customer_segment AS segment_now, latest.country AS country_now
FROM first_lines
LEFT JOIN customer_history_backfill past ON past.customer_id = order_customer_id
    AND past.valid_from <= order_date AND order_date < coalesce(past.valid_to, 'infinity')
LEFT JOIN customer_history_backfill latest ON latest.customer_id = order_customer_id AND latest.valid_to IS NULL

SELECT
    received.sent_at::DATE AS sent_day,
    count(*) AS message_count,
    count(*) - count(m.body) AS undecodable,
    count(m.body) - count(m.order_id) AS null_order_ids,
    count(m.body) - count(m.order_status) AS null_statuses,
    count(*) FILTER (sales NOT BETWEEN 0 AND 1000000) AS sales_out_of_range,
    count(m.body) FILTER (m.order_id IS NULL OR m.order_status IS NULL OR sales NOT BETWEEN 0 AND 1000000) AS rejected,
    count(m.body) - rejected AS accepted
FROM order_messages received
LEFT JOIN decoded_messages m USING (topic_partition, topic_offset)
GROUP BY sent_day

-- What the order consumer returns, apart from the time at which it ran.
SELECT
    topic_partition, topic_offset, batch_no, order_id, order_item_id, customer_id, order_status, sales,
    order_date_text, ingested_at
FROM kept_messages

-- The first message of each order.
SELECT * FROM decoded_messages
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at, topic_partition, topic_offset) = 1

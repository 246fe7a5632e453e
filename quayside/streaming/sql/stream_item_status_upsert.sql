SELECT
    order_item_id, order_id, order_status, sales, min(sent_at) OVER item AS first_sent_at, sent_at AS updated_at,
    count(*) OVER item AS message_count
FROM decoded_messages
WHERE order_item_id IS NOT NULL
WINDOW item AS (PARTITION BY order_item_id)
QUALIFY row_number() OVER (item ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) = 1

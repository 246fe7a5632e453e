SELECT order_id, topic_partition, topic_offset, sent_at, order_item_id, customer_id, order_status, sales
FROM streamed_orders

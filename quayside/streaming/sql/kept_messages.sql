-- The messages in the stream table: the first of each order in each batch.
SELECT * FROM decoded_messages
QUALIFY topic_offset = min(topic_offset) OVER (PARTITION BY topic_partition, batch_no, order_id)

-- The stream table as the warehouse holds it.
SELECT
    topic_partition, topic_offset, order_id, customer_zipcode, order_date_text AS order_date_dateorders,
    quantity::VARCHAR AS order_item_quantity, sales
FROM kept_messages

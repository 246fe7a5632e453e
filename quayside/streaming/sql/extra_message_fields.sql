-- The fields of kept messages beyond the declared ones. A number, array or object may be spelled in any equal way.
WITH keyed AS (
    SELECT topic_partition, topic_offset, key AS field_name, value, type
    FROM kept_messages, json_each(body)
    QUALIFY id = max(id) OVER (PARTITION BY topic_partition, topic_offset, key)
), extras AS (
    SELECT
        topic_partition, topic_offset, field_name,
        if(type = 'BOOLEAN', if(value::VARCHAR = 'true', 'True', 'False'), value ->> '$') AS field_value
    FROM keyed
    WHERE field_name NOT IN (SELECT raw_name FROM order_headers) AND field_name != 'kafka_ingested_at'
        AND field_value != 'NaN'
)
SELECT
    topic_partition, topic_offset, field_name, field_value, order_id,
    nullif(body ->> 'Shipping Mode', 'NaN') AS shipping_mode
FROM kept_messages
LEFT JOIN extras USING (topic_partition, topic_offset)

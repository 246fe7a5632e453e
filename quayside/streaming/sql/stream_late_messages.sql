SELECT *, (epoch_us(newest_seen) - epoch_us(order_date)) // 1000000 AS seconds_behind
FROM (
    SELECT topic_partition, topic_offset, order_id, order_date, max(order_date) OVER (
        PARTITION BY topic_partition ORDER BY topic_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen
    FROM decoded_messages
)
WHERE order_date + INTERVAL 1 HOUR < newest_seen

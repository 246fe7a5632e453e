-- The audit of the stream table, apart from its files.
SELECT
    topic_partition, topic_offset // 100 AS batch_no, count(*) AS message_count,
    count(*) - count(received.body) AS dead_letters, count(received.body) - count(kept.body) AS duplicates_dropped,
    count(kept.body) AS rows_written, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    max(received.sent_at) AS last_sent_at
FROM message_texts received
LEFT JOIN kept_messages kept USING (topic_partition, topic_offset)
GROUP BY 1, 2

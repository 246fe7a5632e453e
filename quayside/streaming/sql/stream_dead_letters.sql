SELECT
    topic_partition, topic_offset, sent_at, payload,
    if(coalesce(trim(payload, ' '), '') = '', 'empty', 'malformed') AS reason,
    CASE
        WHEN reason = 'empty' THEN 'The message has no payload'
        WHEN trim(payload, ' ') LIKE '{%' THEN 'The JSON object is cut off, invalid or followed by more text'
        ELSE 'The payload is not a JSON object'
    END AS error
FROM message_texts
WHERE body IS NULL

-- The decodable messages with typed fields.
SELECT
    message_texts.*, topic_offset // 100 AS batch_no, sales.number AS sales, quantity.whole AS quantity,
    real_days.whole - scheduled.whole AS delay, placed.moment AS order_date, ingested.moment AS ingested_at
FROM message_texts
LEFT JOIN parsed_numbers sales ON sales.number_text = sales_text
LEFT JOIN parsed_numbers quantity ON quantity.number_text = quantity_text
LEFT JOIN parsed_numbers real_days ON real_days.number_text = real_text
LEFT JOIN parsed_numbers scheduled ON scheduled.number_text = scheduled_text
LEFT JOIN parsed_times placed ON placed.time_text = order_date_text
LEFT JOIN parsed_times ingested ON ingested.time_text = ingested_text
WHERE body IS NOT NULL

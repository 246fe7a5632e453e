-- Every readable time text of the sources, with the time it means.
WITH texts AS (
    SELECT order_date_dateorders AS text FROM order_lines
    UNION SELECT shipping_date_dateorders FROM order_lines
    UNION SELECT return_date FROM order_returns
    UNION SELECT complaint_date FROM customer_complaints
    UNION SELECT open_date FROM store_regions
    UNION SELECT date_text FROM day_documents
    UNION SELECT unnest([order_date_text, ingested_text]) FROM message_texts
    UNION SELECT fields[5] FROM depot_records
)
SELECT
    text AS time_text,
    CASE
        WHEN regexp_matches(text, '^0000|/0000|[ T]24:') THEN NULL
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d(:[0-5]\d)?')
            THEN try_strptime(text, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            THEN try_cast(text AS TIMESTAMP)
    END AS moment
FROM texts

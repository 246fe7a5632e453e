-- Every number text of the messages and depot records, as a double and as a whole number.
WITH texts AS (
    SELECT unnest([sales_text, quantity_text, real_text, scheduled_text]) AS text FROM message_texts
    UNION SELECT unnest(fields) FROM depot_records
)
SELECT
    text AS number_text,
    try_cast(trim(text, ' ') AS DOUBLE) AS number,
    try_cast(round(try_cast(trim(text, ' ') AS DOUBLE)) AS BIGINT) AS whole
FROM texts
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')

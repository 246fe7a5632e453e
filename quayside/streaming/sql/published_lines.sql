-- What must come back when the published messages are decoded.
SELECT
    line_no, 37::BIGINT AS key_count, order_id, order_city, product_description, sales,
    TIMESTAMP '2025-01-15 06:00:00' AS ingested_at
FROM dated_lines

WITH cells AS (
    SELECT unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_no FROM depot_records
), classed AS (
    SELECT column_no, CASE
        WHEN cell IS NULL THEN 'empty'
        WHEN regexp_full_match(trim(cell, ' '), '[+-]?\d{1,18}') THEN 'whole'
        WHEN number_text IS NOT NULL THEN 'number'
        ELSE 'text'
    END AS class
    FROM cells
    LEFT JOIN parsed_numbers ON number_text = cell
)
SELECT
    column_no, raw_name, clean_name,
    count(*) FILTER (class = 'empty') AS empty_count,
    count(*) FILTER (class = 'whole') AS whole_count,
    count(*) FILTER (class = 'number') AS number_count,
    count(*) FILTER (class = 'text') AS text_count,
    CASE
        WHEN text_count > 0 OR whole_count + number_count = 0 THEN 'string'
        WHEN number_count > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM order_headers
LEFT JOIN classed USING (column_no)
GROUP BY column_no, raw_name, clean_name

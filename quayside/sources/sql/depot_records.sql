-- The depots' data records, decoded from Latin-1; `fields` is null unless there are exactly 36.
WITH decoded AS (
    SELECT record_no, file_name, array_to_string(
        list_transform(regexp_extract_all(hex(record_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ) AS text
    FROM order_csv_records
    QUALIFY record_no > min(record_no) OVER (PARTITION BY file_name)
), cut AS (
    SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields FROM decoded
)
SELECT record_no, file_name, CASE WHEN len(raw_fields) = 36 THEN list_transform(
    raw_fields, lambda raw: nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
) END AS fields
FROM cut

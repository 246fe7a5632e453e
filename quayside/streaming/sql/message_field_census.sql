WITH seen AS (
    SELECT sent_at, unnest(list_distinct(json_keys(body))) AS field_name FROM message_texts
), counted AS (
    SELECT
        field_name,
        translate(field_name, ' (){},;=' || chr(10) || chr(9), '_') AS clean_name,
        count(*) AS message_count,
        (SELECT count(body) FROM message_texts) - count(*) AS missing_count,
        min(sent_at) AS first_sent_at,
        max(sent_at) AS last_sent_at
    FROM seen
    GROUP BY field_name
)
SELECT
    *,
    field_name = 'kafka_ingested_at' OR field_name IN (SELECT raw_name FROM order_headers) AS is_expected,
    count(*) OVER (PARTITION BY lower(clean_name)) > 1 AS name_collides
FROM counted

-- The daily totals of the stream table, which compaction must not change.
SELECT
    sent_at::DATE AS sent_day, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT (topic_partition, batch_no)) AS batch_count, sum(sales) AS sales_total
FROM kept_messages
GROUP BY sent_day

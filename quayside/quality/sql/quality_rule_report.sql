WITH suites (suite, labels) AS (
    VALUES
        ('orders', 'order_id:not_null order_status:not_null sales:between'),
        ('returns', 'return_id:not_null return_id:unique return_reason:not_null refund_amount:between'),
        ('complaints', 'complaint_id:not_null complaint_id:unique complaint_type:not_null resolved:not_null'),
        ('store_regions', 'store_id:not_null store_id:unique country:not_null region:not_null')
)
SELECT
    suite, split_part(label, ':', 1) AS column_name, split_part(label, ':', 2) AS rule, count(broken) AS row_count,
    count(*) FILTER (list_contains(broken, label)) AS unexpected, unexpected = 0 AS success
FROM (SELECT suite, unnest(split(labels, ' ')) AS label FROM suites)
LEFT JOIN checked_records USING (suite)
GROUP BY suite, label

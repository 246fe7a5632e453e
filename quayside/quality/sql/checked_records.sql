-- Every source row with the list of the rules that it breaks.
WITH checked AS (
    SELECT 'orders' AS suite, line_no::VARCHAR AS record_ref, [
        if(order_id IS NULL, 'order_id:not_null', NULL),
        if(order_status IS NULL, 'order_status:not_null', NULL),
        if(if(isnan(sales), NULL, sales) NOT BETWEEN 0 AND 1000000, 'sales:between', NULL)
    ] AS labels
    FROM order_lines
    UNION ALL
    SELECT 'returns', return_id, [
        if(return_id IS NULL, 'return_id:not_null', NULL),
        if(count(return_id) OVER (PARTITION BY return_id) > 1, 'return_id:unique', NULL),
        if(return_reason IS NULL, 'return_reason:not_null', NULL),
        if(refund_amount NOT BETWEEN 0 AND 500, 'refund_amount:between', NULL)
    ]
    FROM order_returns
    UNION ALL
    SELECT 'complaints', complaint_id, [
        if(complaint_id IS NULL, 'complaint_id:not_null', NULL),
        if(count(complaint_id) OVER (PARTITION BY complaint_id) > 1, 'complaint_id:unique', NULL),
        if(complaint_type IS NULL, 'complaint_type:not_null', NULL),
        if(resolved IS NULL, 'resolved:not_null', NULL)
    ]
    FROM customer_complaints
    UNION ALL
    SELECT 'store_regions', sheet_row::VARCHAR, [
        if(store_id IS NULL, 'store_id:not_null', NULL),
        if(count(store_id) OVER (PARTITION BY store_id) > 1, 'store_id:unique', NULL),
        if(country IS NULL, 'country:not_null', NULL),
        if(region IS NULL, 'region:not_null', NULL)
    ]
    FROM store_regions
)
SELECT suite, record_ref, list_sort(list_filter(labels, lambda label: label IS NOT NULL)) AS broken FROM checked

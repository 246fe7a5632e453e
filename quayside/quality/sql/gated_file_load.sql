SELECT
    file_date,
    count(*) AS row_count,
    count(*) - count(order_id) AS null_order_ids,
    count(*) - count(order_status) AS null_statuses,
    count(*) FILTER (sales < 0 OR sales > 1000000) AS sales_out_of_range,
    null_order_ids + null_statuses + sales_out_of_range = 0 AS passed,
    if(passed, row_count, 0) AS rows_loaded
FROM dated_lines
GROUP BY file_date

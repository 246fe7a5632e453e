SELECT stage, stage_no, if(stage_no <= 4, 1, 2)::BIGINT AS finished_in_attempt, CASE
    WHEN stage_no <= 3 THEN (SELECT count(*) FROM order_lines)
    WHEN stage_no <= 6 THEN (SELECT count(*) FROM first_lines)
    WHEN stage_no = 7 THEN (SELECT count(DISTINCT order_customer_id) FROM first_lines)
    ELSE (SELECT count(*) FROM fct_orders)
END AS row_count
FROM unnest(['land', 'validate', 'bronze', 'silver', 'raw', 'staging', 'history', 'marts', 'test'])
    WITH ORDINALITY AS stages (stage, stage_no)

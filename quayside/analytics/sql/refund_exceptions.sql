WITH accrued AS (
    SELECT
        return_id, order_id, return_date, refund_amount, order_day,
        if(line_count IS NULL, NULL, round(coalesce(total_sales, 0), 2)) AS order_total,
        if(line_count IS NULL, NULL, sum(coalesce(refund_amount, 0)) OVER (
            PARTITION BY order_id ORDER BY return_date NULLS LAST, return_id
        )::DOUBLE) AS refunded_so_far
    FROM silver_returns
    LEFT JOIN order_totals_all_items USING (order_id)
    LEFT JOIN first_lines USING (order_id)
)
SELECT
    return_id, order_id,
    CASE
        WHEN order_total IS NULL THEN 'no_order'
        WHEN return_date::DATE < order_day THEN 'before_order'
        WHEN refunded_so_far > order_total THEN 'over_refund'
    END AS problem,
    refund_amount::DOUBLE AS refund_amount, refunded_so_far, order_total
FROM accrued
WHERE problem IS NOT NULL

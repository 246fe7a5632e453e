WITH products AS (
    SELECT
        market, date_trunc('quarter', order_day)::DATE AS quarter_start, product_card_id AS product_id,
        last(product_name ORDER BY line_no) AS product_name, coalesce(sum(order_item_quantity), 0)::BIGINT AS units,
        round(coalesce(sum(sales), 0), 2) AS sales_total
    FROM last_item_lines
    WHERE order_day IS NOT NULL AND market IS NOT NULL AND product_card_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    market, quarter_start, row_number() OVER (rivals ORDER BY sales_total DESC, product_id) AS sales_rank,
    product_id, product_name, units, sales_total,
    sales_total / nullif(round(sum(sales_total) OVER rivals, 2), 0) AS sales_share
FROM products
WINDOW rivals AS (PARTITION BY market, quarter_start)
QUALIFY sales_rank <= 10

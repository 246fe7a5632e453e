WITH marked AS (
    SELECT *, order_item_id IS NULL OR line_no = max(line_no) OVER (PARTITION BY order_id, order_item_id) AS is_item
    FROM dated_lines
    WHERE order_id IS NOT NULL
)
SELECT
    order_id,
    count(*) AS line_count,
    count(*) FILTER (is_item) AS item_count,
    count(DISTINCT product_card_id) FILTER (is_item) AS product_count,
    (sum(order_item_quantity) FILTER (is_item))::BIGINT AS total_quantity,
    sum(sales) FILTER (is_item) AS total_sales,
    sum(order_item_discount) FILTER (is_item) AS total_discount,
    first(sales ORDER BY line_no) AS first_line_sales,
    if(round(total_sales, 2) = 0, NULL, first_line_sales / total_sales) AS first_line_share
FROM marked
GROUP BY order_id

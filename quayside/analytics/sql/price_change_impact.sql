WITH items AS (
    SELECT * FROM last_item_lines WHERE order_day IS NOT NULL AND product_card_id IS NOT NULL
), changes AS (
    SELECT product_card_id, order_day AS change_day, last(product_price ORDER BY line_no) AS new_price,
        lag(new_price) OVER (PARTITION BY product_card_id ORDER BY order_day) AS old_price
    FROM items
    WHERE product_price IS NOT NULL
    GROUP BY product_card_id, order_day
    QUALIFY new_price <> old_price
)
SELECT
    product_card_id AS product_id, change_day, old_price, new_price,
    coalesce(sum(order_item_quantity) FILTER (order_day < change_day), 0)::BIGINT AS units_before,
    coalesce(sum(order_item_quantity) FILTER (order_day >= change_day), 0)::BIGINT AS units_after,
    coalesce(sum(sales) FILTER (order_day < change_day), 0) AS sales_before,
    coalesce(sum(sales) FILTER (order_day >= change_day), 0) AS sales_after
FROM changes
JOIN items USING (product_card_id)
WHERE order_day - change_day BETWEEN -28 AND 27
GROUP BY ALL

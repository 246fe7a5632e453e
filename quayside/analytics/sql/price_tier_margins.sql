SELECT
    department_name, category_name,
    CASE WHEN product_price < 50 THEN 'Budget' WHEN product_price <= 200 THEN 'Mid-range' ELSE 'Premium' END
        AS price_tier,
    count(*) AS item_count, count(*) FILTER (order_profit_per_order < 0) AS loss_items,
    sum(order_item_quantity)::BIGINT AS units, sum(sales) AS sales_total, sum(order_item_discount) AS discount_total,
    sum(order_profit_per_order) AS profit_total,
    if(round(sales_total, 2) = 0, NULL, discount_total / sales_total) AS discount_rate,
    if(round(sales_total, 2) = 0, NULL, profit_total / sales_total) AS margin
FROM last_item_lines
GROUP BY 1, 2, 3

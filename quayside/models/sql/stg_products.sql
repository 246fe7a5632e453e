SELECT DISTINCT
    product_card_id AS product_id, product_name, category_name, department_name, product_price, product_status
FROM first_lines

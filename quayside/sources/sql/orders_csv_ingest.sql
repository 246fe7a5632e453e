SELECT
    record_no, file_name, fields IS NOT NULL AS is_valid, fields[1] AS order_id, moment AS order_date,
    fields[10] AS order_city, sales.number AS sales, quantity.whole AS order_item_quantity,
    discount.number AS order_item_discount, real_days.whole AS days_for_shipping_real,
    fields[27] AS customer_state, fields[29] AS customer_zipcode, fields[31] AS product_name,
    price.number AS product_price, fields[36] AS product_description
FROM depot_records
LEFT JOIN parsed_times ON time_text = fields[5]
LEFT JOIN parsed_numbers sales ON sales.number_text = fields[11]
LEFT JOIN parsed_numbers quantity ON quantity.number_text = fields[12]
LEFT JOIN parsed_numbers discount ON discount.number_text = fields[13]
LEFT JOIN parsed_numbers real_days ON real_days.number_text = fields[18]
LEFT JOIN parsed_numbers price ON price.number_text = fields[34]

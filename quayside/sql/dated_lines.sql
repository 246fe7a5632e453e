-- All order lines with NaN as null and their times parsed.
SELECT
    order_lines.* REPLACE (
        if(isnan(sales), NULL, sales) AS sales,
        if(isnan(order_item_discount), NULL, order_item_discount) AS order_item_discount,
        if(isnan(order_profit_per_order), NULL, order_profit_per_order) AS order_profit_per_order,
        if(isnan(benefit_per_order), NULL, benefit_per_order) AS benefit_per_order,
        if(isnan(product_price), NULL, product_price) AS product_price
    ),
    placed.moment AS order_date,
    placed.moment::DATE AS order_day,
    shipped.moment AS shipping_date,
    days_for_shipping_real - days_for_shipment_scheduled AS delay
FROM order_lines
LEFT JOIN parsed_times placed ON placed.time_text = order_date_dateorders
LEFT JOIN parsed_times shipped ON shipped.time_text = shipping_date_dateorders

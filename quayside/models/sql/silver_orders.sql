SELECT
    order_id, line_no, sales, order_date, order_month, order_quarter, order_year, is_weekend,
    order_value_usd, order_value_gbp, order_value_eur, processed_at
FROM valued_orders

SELECT DISTINCT
    processed_at AS rate_date,
    order_value_usd / nullif(sales, 0) AS usd_rate,
    order_value_gbp / nullif(sales, 0) AS gbp_rate,
    order_value_eur / nullif(sales, 0) AS eur_rate
FROM valued_orders
WHERE sales IS NOT NULL

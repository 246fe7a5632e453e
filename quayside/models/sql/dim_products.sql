SELECT *, CASE
    WHEN product_price < 50 THEN 'Budget' WHEN product_price <= 200 THEN 'Mid-range' ELSE 'Premium'
END AS price_tier
FROM stg_products

WITH places AS (
    SELECT upper(trim(country, ' ')) AS country, true AS is_store, NULL AS sales FROM silver_stores
    UNION ALL SELECT upper(trim(order_country, ' ')), false, sales FROM first_lines
)
SELECT
    country, count(*) FILTER (is_store) AS store_count, count(*) FILTER (NOT is_store) AS order_count,
    coalesce(sum(sales), 0) AS sales_total, sales_total / nullif(store_count, 0) AS sales_per_store,
    CASE WHEN store_count = 0 THEN 'no_store' WHEN order_count = 0 THEN 'no_orders' ELSE 'covered' END AS coverage
FROM places
WHERE country <> ''
GROUP BY country

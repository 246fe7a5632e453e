WITH levels AS (
    SELECT
        year(order_day) AS order_year, geo_level, if(geo_level >= 1, market, NULL) AS market,
        if(geo_level >= 2, order_region, NULL) AS order_region, if(geo_level = 3, order_country, NULL) AS order_country,
        count(*) AS order_count, count(DISTINCT order_customer_id) AS customer_count, sum(sales) AS sales_total,
        sum(order_profit_per_order) AS profit_total
    FROM (SELECT *, unnest(range(4)) AS geo_level FROM first_lines WHERE order_day IS NOT NULL)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT this.*, if(round(prior.sales_total, 2) = 0, NULL, this.sales_total / prior.sales_total) AS sales_index
FROM levels this
LEFT JOIN levels prior ON prior.order_year = this.order_year - 1
    AND prior.geo_level = this.geo_level
    AND prior.market IS NOT DISTINCT FROM this.market
    AND prior.order_region IS NOT DISTINCT FROM this.order_region
    AND prior.order_country IS NOT DISTINCT FROM this.order_country

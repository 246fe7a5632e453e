WITH dated AS (
    SELECT
        order_id, order_day, sales,
        (SELECT max(run_date) FROM day_rates WHERE run_date <= order_day AND gbp IS NOT NULL) AS gbp_rate_date,
        (SELECT max(run_date) FROM day_rates WHERE run_date <= order_day AND eur IS NOT NULL) AS eur_rate_date
    FROM first_lines
)
SELECT
    order_id, order_day, sales, gbp_rate_date, sales * coalesce(pounds.gbp, 0.79) AS order_value_gbp,
    eur_rate_date, sales * coalesce(euros.eur, 0.92) AS order_value_eur
FROM dated
LEFT JOIN day_rates pounds ON pounds.run_date = gbp_rate_date
LEFT JOIN day_rates euros ON euros.run_date = eur_rate_date

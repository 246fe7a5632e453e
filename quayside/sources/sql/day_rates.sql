-- The three valuation rates of each day that has any, null where missing.
SELECT
    run_date,
    max(rate) FILTER (currency = 'USD') AS usd,
    max(rate) FILTER (currency = 'GBP') AS gbp,
    max(rate) FILTER (currency = 'EUR') AS eur
FROM fx_daily_landing
GROUP BY run_date

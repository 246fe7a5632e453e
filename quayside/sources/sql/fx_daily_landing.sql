WITH quotes AS (
    SELECT *, unnest(['USD', 'GBP', 'EUR', 'CAD', 'AUD', 'NGN', 'JPY', 'ZAR']) AS currency FROM day_documents
)
SELECT run_date, currency, base, moment::DATE AS rate_date, try_cast(rates ->> currency AS DOUBLE) AS rate
FROM quotes
LEFT JOIN parsed_times ON time_text = date_text
WHERE json_type(rates, '$.' || currency) IN ('BIGINT', 'UBIGINT', 'DOUBLE')

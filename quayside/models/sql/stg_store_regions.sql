SELECT * EXCLUDE (sheet_row) REPLACE (upper(trim(region, ' ')) AS region, open_date::DATE AS open_date)
FROM silver_stores

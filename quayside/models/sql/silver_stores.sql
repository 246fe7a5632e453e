SELECT
    store_id, sheet_row, store_name, city, country, region, manager_name, moment AS open_date,
    TIMESTAMP '2025-01-15 06:00:00' AS processed_at
FROM store_regions
LEFT JOIN parsed_times ON time_text = open_date
QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY store_id)

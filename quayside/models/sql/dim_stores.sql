SELECT * EXCLUDE (processed_at), 2025 - year(open_date) AS years_open FROM stg_store_regions

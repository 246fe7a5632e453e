WITH spine AS (
    SELECT unnest(generate_series(
        make_date(year(min(order_day)), 1, 1), make_date(year(max(order_day)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS date_id
    FROM dated_lines
)
SELECT
    date_id, year(date_id) AS year, month(date_id) AS month, day(date_id) AS day, quarter(date_id) AS quarter,
    weekofyear(date_id) AS week_of_year, dayofweek(date_id) AS day_of_week, strftime(date_id, '%a') AS day_name,
    strftime(date_id, '%b') AS month_name, isodow(date_id) >= 6 AS is_weekend
FROM spine

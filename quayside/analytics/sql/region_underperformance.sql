WITH sold AS (
    SELECT date_trunc('week', order_day)::DATE AS week_start, order_region,
        round(coalesce(sum(sales), 0), 2)::DECIMAL(30, 2) AS amount
    FROM first_lines
    WHERE order_day IS NOT NULL AND order_region IS NOT NULL
    GROUP BY ALL
), every_week AS (
    SELECT order_region,
        unnest(generate_series(min(week_start), (SELECT max(week_start) FROM sold), INTERVAL 7 DAY))::DATE AS week_start
    FROM sold
    GROUP BY order_region
), compared AS (
    SELECT week_start, order_region, coalesce(amount, 0)::DOUBLE AS week_sales, sum(amount) OVER (
        PARTITION BY order_region ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )::DOUBLE / 4 AS baseline
    FROM every_week
    LEFT JOIN sold USING (order_region, week_start)
)
SELECT *, week_sales / baseline AS performance,
    rank() OVER (PARTITION BY week_start ORDER BY round(week_sales / baseline, 6)) AS weakest_rank
FROM compared
WHERE baseline > 0

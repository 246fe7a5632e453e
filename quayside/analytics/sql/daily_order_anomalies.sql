WITH busy AS (
    SELECT market, order_day, count(*) AS n
    FROM first_lines
    WHERE market IS NOT NULL AND order_day IS NOT NULL
    GROUP BY ALL
), every_day AS (
    SELECT market, min(order_day) AS first_day,
        unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM busy
    GROUP BY market
), compared AS (
    SELECT market, order_day, coalesce(n, 0) AS order_count, median(coalesce(n, 0)) OVER (
        PARTITION BY market, isodow(order_day) ORDER BY order_day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS expected
    FROM every_day
    LEFT JOIN busy USING (market, order_day)
    QUALIFY order_day >= first_day + 56
)
SELECT *, CASE
    WHEN (order_count - expected) ** 2 <= 16 * greatest(expected, 1) THEN 'normal'
    WHEN order_count > expected THEN 'spike'
    ELSE 'drop'
END AS verdict
FROM compared

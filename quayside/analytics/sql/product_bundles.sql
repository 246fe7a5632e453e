WITH members AS (
    SELECT DISTINCT order_id, product_card_id AS product FROM order_lines
    WHERE order_id IS NOT NULL AND product_card_id IS NOT NULL
), scale AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(3, baskets / 1000) AS needed FROM members
), ones AS (
    SELECT order_id, product, count(*) OVER (PARTITION BY product) AS n, n / (SELECT baskets FROM scale) AS share
    FROM members
    QUALIFY count(*) OVER (PARTITION BY product) >= (SELECT needed FROM scale)
), twos AS (
    SELECT order_id, [head.product, tail.product] AS items, head.share * tail.share AS share
    FROM ones head JOIN ones tail USING (order_id)
    WHERE head.product < tail.product
    QUALIFY count(*) OVER (PARTITION BY head.product, tail.product) >= (SELECT needed FROM scale)
), threes AS (
    SELECT order_id, list_append(head.items, product) AS items, head.share * tail.share AS share
    FROM twos head JOIN ones tail USING (order_id)
    WHERE head.items[-1] < product
    QUALIFY count(*) OVER (PARTITION BY head.items, product) >= (SELECT needed FROM scale)
), fours AS (
    SELECT order_id, list_append(head.items, product) AS items, head.share * tail.share AS share
    FROM threes head JOIN ones tail USING (order_id)
    WHERE head.items[-1] < product
    QUALIFY count(*) OVER (PARTITION BY head.items, product) >= (SELECT needed FROM scale)
)
SELECT
    array_to_string(items, '+') AS bundle, len(items) AS bundle_size, count(*) AS basket_count,
    count(*) / (SELECT baskets FROM scale) AS support, count(*) / (SELECT baskets FROM scale) / min(share) AS lift
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items

WITH seen AS (
    SELECT *, [product_price::VARCHAR, product_status] AS tracked
    FROM delivered_orders
    WHERE product_card_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_at, product_card_id)
), changed AS (
    SELECT * FROM seen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_card_id ORDER BY run_at)
)
SELECT
    product_card_id AS product_id, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY product_card_id ORDER BY run_at) AS valid_to,
    product_name, category_name, department_name, product_price, product_status,
    run_at AS updated_at, md5(run_at || '|' || product_card_id) AS scd_id
FROM changed

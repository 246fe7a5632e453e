WITH kept AS (
    SELECT * FROM dated_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_date, order_id)
), seen AS (
    SELECT *, file_date + INTERVAL 6 HOUR AS run_at, [product_price::VARCHAR, product_status] AS tracked
    FROM kept
    WHERE product_card_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_date, product_card_id)
), changed AS (
    SELECT * FROM seen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_card_id ORDER BY run_at)
)
SELECT
    product_card_id AS product_id, row_number() OVER versions AS version_no, run_at AS valid_from,
    lead(run_at) OVER versions AS valid_to, product_name, category_name, department_name, product_price, product_status
FROM changed
WINDOW versions AS (PARTITION BY product_card_id ORDER BY run_at)

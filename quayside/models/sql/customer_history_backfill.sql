WITH kept AS (
    SELECT * FROM order_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_date, order_id)
), seen AS (
    SELECT *, file_date + INTERVAL 6 HOUR AS run_at,
        [customer_city, customer_state, customer_country, customer_segment] AS tracked
    FROM kept
    WHERE order_customer_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_date, order_customer_id)
), changed AS (
    SELECT * FROM seen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY order_customer_id ORDER BY run_at)
)
SELECT
    order_customer_id AS customer_id, row_number() OVER versions AS version_no, run_at AS valid_from,
    lead(run_at) OVER versions AS valid_to, customer_segment, customer_city AS city, customer_state AS state,
    customer_country AS country, customer_zipcode AS zipcode
FROM changed
WINDOW versions AS (PARTITION BY order_customer_id ORDER BY run_at)

WITH seen AS (
    SELECT *, [customer_city, customer_state, customer_country, customer_segment] AS tracked
    FROM delivered_orders
    WHERE order_customer_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_at, order_customer_id)
), changed AS (
    SELECT * FROM seen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY order_customer_id ORDER BY run_at)
)
SELECT
    order_customer_id AS customer_id, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY order_customer_id ORDER BY run_at) AS valid_to,
    customer_fname AS first_name, customer_lname AS last_name, customer_email AS email, customer_segment,
    customer_city AS city, customer_state AS state, customer_country AS country, customer_zipcode AS zipcode,
    run_at AS updated_at, md5(run_at || '|' || order_customer_id) AS scd_id
FROM changed

SELECT
    complaint_id, customer_id, complaint_date AS complaint_day, order_id,
    complaint_date - order_day AS days_since_order, delay AS shipping_delay_days
FROM stg_customer_complaints
LEFT JOIN first_lines ON order_customer_id = customer_id
    AND order_id IS NOT NULL AND order_day BETWEEN complaint_date - 30 AND complaint_date
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY order_date DESC, line_no DESC) = 1

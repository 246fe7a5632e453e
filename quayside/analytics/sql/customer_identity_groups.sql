WITH RECURSIVE accounts AS (
    SELECT
        order_customer_id AS customer_id, order_id, lower(trim(customer_email, ' ')) AS email,
        list_transform([customer_fname, customer_lname, customer_zipcode], lambda x: nullif(lower(trim(x, ' ')), ''))
            AS address
    FROM order_lines
    WHERE order_customer_id IS NOT NULL
), identifiers AS (
    SELECT customer_id, [email] AS identifier FROM accounts WHERE contains(email, '@')
    UNION SELECT customer_id, address FROM accounts WHERE list_count(address) = 3
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reached.customer_id, there.customer_id
    FROM reached
    JOIN identifiers here ON here.customer_id = reached.other
    JOIN identifiers there USING (identifier)
), people AS (
    SELECT customer_id, min(other) AS person_id, count(DISTINCT other) AS account_count FROM reached GROUP BY ALL
)
SELECT *
FROM people
JOIN (
    SELECT person_id, count(DISTINCT order_id) AS person_orders
    FROM people JOIN accounts USING (customer_id)
    GROUP BY ALL
) USING (person_id)

-- Every message with the text of the fields that the jobs use; `body` is null if it is undecodable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS body
    FROM order_messages
)
SELECT
    *,
    nullif(body ->> 'Order Id', 'NaN') AS order_id,
    nullif(body ->> 'Order Item Id', 'NaN') AS order_item_id,
    nullif(body ->> 'Order Customer Id', 'NaN') AS customer_id,
    nullif(body ->> 'Order Status', 'NaN') AS order_status,
    nullif(body ->> 'Order Region', 'NaN') AS order_region,
    nullif(body ->> 'Order Country', 'NaN') AS order_country,
    nullif(body ->> 'Customer Zipcode', 'NaN') AS customer_zipcode,
    nullif(body ->> 'order date (DateOrders)', 'NaN') AS order_date_text,
    body ->> 'kafka_ingested_at' AS ingested_text,
    body ->> 'Sales' AS sales_text,
    body ->> 'Order Item Quantity' AS quantity_text,
    body ->> 'Days for shipping (real)' AS real_text,
    body ->> 'Days for shipment (scheduled)' AS scheduled_text
FROM parsed

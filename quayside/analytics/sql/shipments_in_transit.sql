SELECT
    order_day + age::INT AS transit_day, order_region, shipping_mode, count(*) AS in_transit,
    count(*) FILTER (age >= days_for_shipment_scheduled) AS overdue
FROM (SELECT *, unnest(range(shipping_date::DATE - order_day)) AS age FROM first_lines)
GROUP BY ALL

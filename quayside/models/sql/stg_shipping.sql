SELECT
    order_id, shipping_mode, delivery_status, late_delivery_risk, days_for_shipping_real AS days_shipping_real,
    days_for_shipment_scheduled AS days_shipping_scheduled, delay AS shipping_delay_days, shipping_date, order_date
FROM first_lines

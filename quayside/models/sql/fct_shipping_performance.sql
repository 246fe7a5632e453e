SELECT *, delivery_status IS NOT DISTINCT FROM 'Shipping on time' AS is_on_time FROM stg_shipping

-- The headers of an order file with their position.
SELECT column_no, raw_name, translate(raw_name, ' ()', '_') AS clean_name
FROM unnest([
    'Order Id', 'Order Item Id', 'Order Customer Id', 'Order Status', 'order date (DateOrders)', 'Market',
    'Order Region', 'Order Country', 'Order State', 'Order City', 'Sales', 'Order Item Quantity',
    'Order Item Discount', 'Order Profit Per Order', 'Benefit per order', 'Shipping Mode',
    'shipping date (DateOrders)', 'Days for shipping (real)', 'Days for shipment (scheduled)', 'Delivery Status',
    'Late_delivery_risk', 'Customer Fname', 'Customer Lname', 'Customer Email', 'Customer Segment',
    'Customer City', 'Customer State', 'Customer Country', 'Customer Zipcode', 'Product Card Id', 'Product Name',
    'Category Name', 'Department Name', 'Product Price', 'Product Status', 'Product Description'
]) WITH ORDINALITY AS headers (raw_name, column_no)

"""Explicit schemas for the source tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions.text import clean_name

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()

# Order file headers and their data types, in file order. Message payloads use the same headers as keys.
ORDER_HEADERS = {
    "Order Id": TEXT,
    "Order Item Id": TEXT,
    "Order Customer Id": TEXT,
    "Order Status": TEXT,
    "order date (DateOrders)": TEXT,
    "Market": TEXT,
    "Order Region": TEXT,
    "Order Country": TEXT,
    "Order State": TEXT,
    "Order City": TEXT,
    "Sales": NUMBER,
    "Order Item Quantity": WHOLE,
    "Order Item Discount": NUMBER,
    "Order Profit Per Order": NUMBER,
    "Benefit per order": NUMBER,
    "Shipping Mode": TEXT,
    "shipping date (DateOrders)": TEXT,
    "Days for shipping (real)": WHOLE,
    "Days for shipment (scheduled)": WHOLE,
    "Delivery Status": TEXT,
    "Late_delivery_risk": WHOLE,
    "Customer Fname": TEXT,
    "Customer Lname": TEXT,
    "Customer Email": TEXT,
    "Customer Segment": TEXT,
    "Customer City": TEXT,
    "Customer State": TEXT,
    "Customer Country": TEXT,
    "Customer Zipcode": TEXT,
    "Product Card Id": TEXT,
    "Product Name": TEXT,
    "Category Name": TEXT,
    "Department Name": TEXT,
    "Product Price": NUMBER,
    "Product Status": TEXT,
    "Product Description": TEXT,
}

# Table column names are the sanitized, lowercased headers, e.g. order_date_dateorders.
COLUMN_TO_HEADER = {clean_name(header).lower(): header for header in ORDER_HEADERS}
ORDER_FIELDS = {
    column: ORDER_HEADERS[header] for column, header in COLUMN_TO_HEADER.items()
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "order_lines": build_schema(line_no=WHOLE, file_date=DATE, **ORDER_FIELDS),
    "order_csv_records": build_schema(
        record_no=WHOLE, file_name=TEXT, record_bytes=BinaryType()
    ),
    "order_messages": build_schema(
        topic_partition=WHOLE, topic_offset=WHOLE, sent_at=TIME, payload=TEXT
    ),
    "send_failures": build_schema(line_no=WHOLE, error_text=TEXT),
    "order_returns": build_schema(
        return_id=TEXT,
        order_id=TEXT,
        return_date=TEXT,
        return_reason=TEXT,
        refund_amount=DecimalType(10, 2),
    ),
    "customer_complaints": build_schema(
        complaint_id=TEXT,
        customer_id=TEXT,
        complaint_date=TEXT,
        complaint_type=TEXT,
        resolved=TEXT,
    ),
    "store_regions": build_schema(
        sheet_row=WHOLE,
        store_id=TEXT,
        store_name=TEXT,
        city=TEXT,
        country=TEXT,
        region=TEXT,
        manager_name=TEXT,
        open_date=TEXT,
    ),
    "rate_documents": build_schema(fetch_id=WHOLE, run_date=DATE, response=TEXT),
}

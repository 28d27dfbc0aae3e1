"""Invoice line schemas and related business constants."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HOME_COUNTRY = "United Kingdom"
RETURN_PREFIX = "C"

PRICE_TYPE = DecimalType(18, 4)

# Maps each of the eight source columns to its header in CSV files and workbooks.
SOURCE_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
SOURCE_COLUMNS = tuple(SOURCE_HEADERS)
PERIOD_COLUMNS = ("invoice_year", "invoice_month")
PRODUCT_COLUMNS = ("stock_code", "description")

LINE_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("unit_price", PRICE_TYPE),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)
DELIVERED_LINE_SCHEMA = StructType(
    [*LINE_SCHEMA, StructField("received_at", TimestampNTZType())]
)

"""Declared schemas and column orders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The collector's stored tick record: three nullable fields.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Behaviour", T.StringType()),
        T.StructField("Price", T.IntegerType()),
    ]
)

# Same record with the price read as a fractional number.
TICK_SCHEMA_FRACTIONAL = T.StructType(
    [
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Behaviour", T.StringType()),
        T.StructField("Price", T.DoubleType()),
    ]
)

# A landed poll: the raw response of one request for one asset's quote.
QUOTE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("AddressLine", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("PinCode", T.StringType()),
        T.StructField("ContactNumber", T.StringType()),
    ]
)

LINE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("ItemCode", T.StringType()),
        T.StructField("ItemDescription", T.StringType()),
        T.StructField("ItemPrice", T.DoubleType()),
        T.StructField("ItemQty", T.IntegerType()),
        T.StructField("TotalValue", T.DoubleType()),
    ]
)

# Declared invoice document, as carried in files and topic messages.
INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNumber", T.StringType()),
        T.StructField("CreatedTime", T.LongType()),
        T.StructField("StoreID", T.StringType()),
        T.StructField("PosID", T.StringType()),
        T.StructField("CashierID", T.StringType()),
        T.StructField("CustomerType", T.StringType()),
        T.StructField("CustomerCardNo", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("NumberOfItems", T.IntegerType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("CGST", T.DoubleType()),
        T.StructField("SGST", T.DoubleType()),
        T.StructField("CESS", T.DoubleType()),
        T.StructField("DeliveryType", T.StringType()),
        T.StructField("DeliveryAddress", ADDRESS_SCHEMA),
        T.StructField("InvoiceLineItems", T.ArrayType(LINE_ITEM_SCHEMA)),
    ]
)

# Header fields repeated on every flattened line item, in output order.
INVOICE_HEADER_COLUMNS = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "PosID",
    "CustomerType",
    "PaymentMethod",
    "DeliveryType",
)
ADDRESS_COLUMNS = ("City", "State", "PinCode")
ITEM_COLUMNS = ("ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue")

# The fifteen columns of a flattened invoice line, in output order.
FLAT_INVOICE_COLUMNS = INVOICE_HEADER_COLUMNS + ADDRESS_COLUMNS + ITEM_COLUMNS

FLAT_INVOICE_SCHEMA = T.StructType(
    [INVOICE_SCHEMA[c] for c in INVOICE_HEADER_COLUMNS]
    + [ADDRESS_SCHEMA[c] for c in ADDRESS_COLUMNS]
    + [LINE_ITEM_SCHEMA[c] for c in ITEM_COLUMNS]
)

# Spark's schema of a Kafka record.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Ticks as written back to tick folders.
STORED_TICK_COLUMNS = ("Timestamp", "Behaviour", "Price")

# A tick folder read back: the stored fields plus the per-asset folder name.
TICK_FOLDER_SCHEMA = T.StructType(TICK_SCHEMA.fields + [T.StructField("asset", T.StringType())])

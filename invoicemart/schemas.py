"""Declared schemas of the raw inputs and the stored histories."""

from pyspark.sql import types as T

PRICE = T.DecimalType(17, 9)
MONEY = T.DecimalType(38, 9)

# The eight columns of a raw invoice line, by name, as the extract delivers them.
INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", PRICE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
LINE_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]

# Later delivery batches: the batch, the time the delivery arrived, then a raw line.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *INVOICE_LINE_SCHEMA.fields,
    ]
)

COUNTRY_REGION_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("region", T.StringType())]
)

_VALIDITY = [
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
]

CUSTOMER_HISTORY_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("country", T.StringType()), *_VALIDITY]
)

PRODUCT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("unit_price", PRICE),
        T.StructField("stock_code_type", T.StringType()),
        *_VALIDITY,
    ]
)

CLEAN_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", PRICE),
        T.StructField("invoice_at", T.TimestampNTZType()),
        T.StructField("stock_code_type", T.StringType()),
        T.StructField("is_cancelled", T.BooleanType()),
    ]
)

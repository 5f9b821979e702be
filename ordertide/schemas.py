"""Fixed schemas of the order stream and of the three current tables.

The event schema is declared, never inferred: every field is nullable, names are
case-sensitive, unknown fields are ignored and a value whose JSON type does not fit its
column parses to null while the rest of the event stays.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_STRUCT = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

ITEM_STRUCT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("line_total", T.DoubleType()),
    ]
)

# created_at stays text in the wire schema; parse_orders turns it into an instant.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("customer", CUSTOMER_STRUCT),
        T.StructField("items", T.ArrayType(ITEM_STRUCT)),
    ]
)

# Top-level field names the event schema declares, in wire order.
DECLARED_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Raw stream record as read from the broker or from landed files.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

RECORD_KEY = ["kafka_partition", "kafka_offset"]
# Arrival order of stream records, compared left to right.
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
# The same order as stored on table rows: the position of the record a row came from.
POSITION_COLUMNS = ["src_ts", "src_partition", "src_offset"]

CUSTOMER_ATTRIBUTES = ["full_name", "email", "country", "device", "segment", "age"]
ORDER_ATTRIBUTES = [
    "customer_id",
    "created_at",
    "currency",
    "status",
    "channel",
    "payment_method",
    "total_amount",
]
ITEM_ATTRIBUTES = ["item_pos", "product_name", "category", "quantity", "unit_price", "line_total"]

CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_ATTRIBUTES, *POSITION_COLUMNS]
ORDER_COLUMNS = ["order_id", *ORDER_ATTRIBUTES, *POSITION_COLUMNS]
ITEM_COLUMNS = ["order_id", "product_id", *ITEM_ATTRIBUTES, *POSITION_COLUMNS]

CUSTOMER_KEY = ["customer_id"]
ORDER_KEY = ["order_id"]
ITEM_KEY = ["order_id", "product_id"]

PARSED_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "order_id",
    "created_at",
    "currency",
    "status",
    "channel",
    "payment_method",
    "total_amount",
    "customer",
    "items",
]

FLAT_LINE_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "item_pos",
    "order_id",
    "created_at",
    "currency",
    "status",
    "channel",
    "payment_method",
    "total_amount",
    "customer_id",
    "full_name",
    "email",
    "customer_country",
    "device",
    "segment",
    "age",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "line_total",
]

REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value", "reason"]

# Reject reasons, in the order they are tested; the first that applies is recorded.
MALFORMED = "malformed"
NULL_KEY = "null_key"
NO_ITEMS = "no_items"
REJECT_REASONS = [MALFORMED, NULL_KEY, NO_ITEMS]

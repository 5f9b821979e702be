"""From raw stream records to typed events, rejects and flat lines.

The parsing steps are narrow, per-record transformations, so they run unchanged on batch
and streaming DataFrames and never shuffle. Deduplicating copies of a record (rows equal
in kafka_partition and kafka_offset) is left to the consumers that need one row per
record, after they have projected down to the columns they use. `balance_partitions`
is the one step that may shuffle: it spreads a source read in too few splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions import event_time, is_json_object
from ordertide.functions.json import holds_one_value
from ordertide.schemas import (
    EVENT_SCHEMA,
    FLAT_LINE_COLUMNS,
    MALFORMED,
    NO_ITEMS,
    NULL_KEY,
    PARSED_COLUMNS,
    RECORD_KEY,
    REJECT_COLUMNS,
)


_CORRUPT = "_unparsed"
_PARSE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField(_CORRUPT, T.StringType())])
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def balance_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread a source read in fewer than `min_partitions` splits (a few large row groups)
    over `min_partitions` tasks, so parsing uses every core. Sources with enough splits,
    as at scale, are returned unchanged and are not shuffled."""
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def _text_fields(schema: T.DataType) -> list[str]:
    """Names of all text fields of a schema, nested ones included."""
    if isinstance(schema, T.ArrayType):
        return _text_fields(schema.elementType)
    names = []
    for field in schema.fields if isinstance(schema, T.StructType) else []:
        names += [field.name] if isinstance(field.dataType, T.StringType) else _text_fields(field.dataType)
    return sorted(set(names))


# A text field followed by a value that is neither a string nor null.
_MISTYPED_TEXT = rf'"({"|".join(_text_fields(EVENT_SCHEMA))})"(\s*:\s*[^"n\s])'


def without_mistyped_text(text: Column) -> Column:
    """The message with text fields that hold another type renamed, so that they count as absent.

    The JSON parser would turn such numbers and objects into text. An unescaped quote before and
    after the name and a colon behind it only occur around a key, never inside a string.
    """
    return F.regexp_replace(text, _MISTYPED_TEXT, '"not text: $1"$2')


def decode_messages(raw: DataFrame) -> DataFrame:
    """Add the message text: the value bytes read as UTF-8, null where they aren't valid."""
    return raw.withColumn("text", F.try_validate_utf8(F.col("value").cast("string")))


def reject_reason(is_object: Column, order_id: Column, customer: Column, items: Column) -> Column:
    """The first reason that keeps an event out of the order tables, or null if accepted."""
    return (
        F.when(~is_object, F.lit(MALFORMED))
        .when(order_id.isNull() | customer.isNull() | customer["customer_id"].isNull(), F.lit(NULL_KEY))
        .when(items.isNull() | (F.size(items) == 0), F.lit(NO_ITEMS))
    )


def classify_messages(raw: DataFrame) -> DataFrame:
    """Parse every record under the fixed event schema and attach its reject reason.

    Output: the record columns (kafka_partition, kafka_offset, kafka_ts, value), the nine
    event fields with created_at as an instant, and `reason` (null when accepted). The
    JSON is parsed once per row; later steps only read struct fields.
    """
    text = F.col("text")
    # The parse happens in a one-row generator: filters on the parsed fields (such as
    # "accepted only") cannot be pushed below it, so each message is parsed once rather
    # than once per field the filter reads.
    parsed = decode_messages(raw).select(
        *[F.col(c) for c in ("kafka_partition", "kafka_offset", "kafka_ts", "value", "text")],
        F.inline(F.array(F.struct(F.from_json(without_mistyped_text(text), _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_event")))),
    )
    event = F.col("_event")
    # A clean parse of text with nothing after its value is one JSON object. The parser flags
    # everything else it could not fully read (truncated text, arrays, literals, and
    # also mistyped fields); only those rare rows are scanned again to tell a complete
    # object with a mistyped field from broken text.
    is_object = (
        F.when(event.isNull(), F.lit(False))
        .when(event[_CORRUPT].isNull(), holds_one_value(text))
        .otherwise(is_json_object(text))
    )
    parsed = parsed.withColumn("_is_object", is_object)
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "value",
        event["order_id"].alias("order_id"),
        event_time(event["created_at"]).alias("created_at"),
        event["currency"].alias("currency"),
        event["status"].alias("status"),
        event["channel"].alias("channel"),
        event["payment_method"].alias("payment_method"),
        event["total_amount"].alias("total_amount"),
        event["customer"].alias("customer"),
        event["items"].alias("items"),
        "_is_object",
    ).select(
        "*",
        reject_reason(F.col("_is_object"), F.col("order_id"), F.col("customer"), F.col("items")).alias(
            "reason"
        ),
    ).drop("_is_object")


def accepted_events(classified: DataFrame) -> DataFrame:
    """Events that feed the order tables (no reject reason). Copies are not removed."""
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected records with their reason. Copies are not removed."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_orders(classified: DataFrame) -> DataFrame:
    """Records that are JSON objects, as typed nested events (copies not removed)."""
    return classified.where(F.col("reason").isNull() | (F.col("reason") != MALFORMED)).select(
        *PARSED_COLUMNS
    )


def one_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per stream record; copies are identical, so any one will do."""
    return df.dropDuplicates(RECORD_KEY)


def flatten_customer(events: DataFrame) -> DataFrame:
    """Lift the seven customer fields to columns; country becomes customer_country."""
    c = F.col("customer")
    return events.select(
        "*",
        c["customer_id"].alias("customer_id"),
        c["full_name"].alias("full_name"),
        c["email"].alias("email"),
        c["country"].alias("customer_country"),
        c["device"].alias("device"),
        c["segment"].alias("segment"),
        c["age"].alias("age"),
    ).drop("customer")


def explode_items(events: DataFrame) -> DataFrame:
    """One row per element of items, header repeated; item_pos is the zero-based position.

    Elements with a null product_id stay. Events without items produce no rows, so only
    accepted events (which always have items) should be passed in.
    """
    exploded = events.select("*", F.posexplode("items").alias("item_pos", "_item")).drop("items")
    item = F.col("_item")
    return exploded.select(
        "*",
        item["product_id"].alias("product_id"),
        item["product_name"].alias("product_name"),
        item["category"].alias("category"),
        item["quantity"].alias("quantity"),
        item["unit_price"].alias("unit_price"),
        item["line_total"].alias("line_total"),
    ).drop("_item")


def flatten_orders(events: DataFrame) -> DataFrame:
    """Accepted events to flat lines: one row per item with order and customer fields."""
    return explode_items(flatten_customer(events)).select(*FLAT_LINE_COLUMNS)

"""Audit reports over the raw stream and over the versions the upserts choose between.

Record-level reports first reduce copies (rows equal in kafka_partition and
kafka_offset) on a narrow projection, never on the full message bytes. Version-level
reports order each key's candidates with the bucketed helpers in `sequence`, so a hot
customer or order id is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import is_json_object, seconds_between, top_level_fields
from ordertide.operators.merge import customer_candidates, order_candidates
from ordertide.operators.sequence import number_and_next, previous_row, time_bucket
from ordertide.schemas import (
    ARRIVAL_ORDER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    DECLARED_FIELDS,
    EVENT_SCHEMA,
    ORDER_COLUMNS,
    POSITION_COLUMNS,
    RECORD_KEY,
)

ACCEPTED = "accepted"
LATE_AFTER_SECONDS = 3600


# Record-level reports -------------------------------------------------------------------


def reject_summary(classified: DataFrame) -> DataFrame:
    """Records per reject reason, plus 'accepted' for the rest; sums to the record count."""
    per_record = classified.select(*RECORD_KEY, F.coalesce("reason", F.lit(ACCEPTED)).alias("reason")).distinct()
    return per_record.groupBy("reason").agg(F.count(F.lit(1)).alias("record_count"))


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Per stream partition: distinct records, offset range, offsets missing in it, time span."""
    records = messages.select(*RECORD_KEY, "kafka_ts").distinct()
    return (
        records.groupBy("kafka_partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
            F.min("kafka_ts").alias("first_kafka_ts"),
            F.max("kafka_ts").alias("last_kafka_ts"),
        )
        .select(
            "kafka_partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            "first_kafka_ts",
            "last_kafka_ts",
        )
    )


def schema_drift_fields(messages: DataFrame) -> DataFrame:
    """Top-level JSON fields the event schema does not declare, with records holding each."""
    text = F.col("value").cast("string")
    fields = messages.where(is_json_object(text)).select(
        *RECORD_KEY, F.explode(F.array_distinct(top_level_fields(text))).alias("field")
    )
    undeclared = fields.where(~F.col("field").isin(DECLARED_FIELDS)).distinct()
    return undeclared.groupBy("field").agg(F.count(F.lit(1)).alias("record_count"))


def late_arrivals(accepted: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Accepted events that arrived more than `after_seconds` after their creation time."""
    delay = seconds_between(F.col("kafka_ts"), F.col("created_at"))
    return (
        accepted.where(F.col("created_at").isNotNull())
        .select(*RECORD_KEY, "order_id", "created_at", "kafka_ts", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > F.lit(float(after_seconds)))
        .distinct()
    )


def redeliveries(messages: DataFrame) -> DataFrame:
    """Message texts held by two or more distinct records, compared byte for byte.

    Records are first grouped by a SHA-256 digest, which shuffles 32 bytes per record
    instead of the message. Only the records whose digest repeats are then grouped by
    their full value, which makes the result exact even if two texts shared a digest.
    """
    digests = messages.where(F.col("value").isNotNull()).select(
        *RECORD_KEY, "kafka_ts", F.sha2(F.col("value"), 256).alias("digest")
    ).distinct()
    repeated = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("digest")
    candidates = (
        messages.where(F.col("value").isNotNull())
        .withColumn("digest", F.sha2(F.col("value"), 256))
        .join(repeated, "digest", "left_semi")
        .select(*RECORD_KEY, "kafka_ts", "value")
        .dropDuplicates(RECORD_KEY)
    )
    grouped = candidates.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
    )
    text = F.col("value").cast("string")
    order_id = F.when(is_json_object(text), F.from_json(text, EVENT_SCHEMA)["order_id"])
    return grouped.where(F.col("copies") >= 2).select(
        "value", order_id.alias("order_id"), "copies", "first_kafka_ts", "last_kafka_ts"
    )


def drop_redeliveries(messages: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Records kept once redeliveries are dropped (the batch form of the stream filter).

    A record is dropped when an earlier record, by arrival order, has the same non-null
    bytes and arrived at most `window_seconds` before it; the nearest earlier copy
    decides. Records with a null value are all kept.
    """
    records = messages.dropDuplicates(RECORD_KEY).select(*RECORD_KEY, "kafka_ts", "value")
    with_prev = previous_row(
        records.where(F.col("value").isNotNull()), ["value"], ARRIVAL_ORDER, ["kafka_ts"], time_bucket("kafka_ts")
    )
    gap = seconds_between(F.col("kafka_ts"), F.col("previous")["kafka_ts"])
    kept = with_prev.where(F.col("previous").isNull() | (gap > F.lit(float(window_seconds))))
    columns = [*RECORD_KEY, "kafka_ts", "value"]
    return kept.select(*columns).unionByName(records.where(F.col("value").isNull()).select(*columns))


def stale_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Current lines that their order's winning event does not list.

    Lines are never deleted, so an update that drops a line (or a reused order id)
    leaves the old line in place; these are the lines `stale_lines="replace"` removes.
    """
    winners = orders.select("order_id", *[F.col(c).alias(f"order_{c}") for c in POSITION_COLUMNS])
    joined = items.join(winners, "order_id", "inner")
    same = F.lit(True)
    for c in POSITION_COLUMNS:
        same = same & (F.col(c) == F.col(f"order_{c}"))
    return joined.where(~same).select(
        "order_id",
        "product_id",
        "category",
        "line_total",
        F.col("src_ts").alias("line_src_ts"),
        F.col("order_src_ts").alias("order_src_ts"),
    )


def repeated_product_lines(accepted: DataFrame) -> DataFrame:
    """Per product: events listing it more than once, and the lines the later one overwrote.

    Resolved inside each event's own items array; copies of a record count once.
    """
    items = F.col("items")
    overwritten = F.filter(
        F.transform(items, lambda item, pos: F.struct(pos.alias("pos"), item["product_id"].alias("product_id"))),
        lambda line: line["product_id"].isNotNull()
        & F.exists(
            F.transform(items, lambda item, pos: F.struct(pos.alias("pos"), item["product_id"].alias("product_id"))),
            lambda other: (other["product_id"] == line["product_id"]) & (other["pos"] > line["pos"]),
        ),
    )
    lines = accepted.select(*RECORD_KEY, F.explode(overwritten).alias("line")).select(
        *RECORD_KEY, F.col("line.product_id").alias("product_id"), F.col("line.pos").alias("pos")
    ).distinct()
    return lines.groupBy("product_id").agg(
        F.count_distinct(*RECORD_KEY).alias("events"), F.count(F.lit(1)).alias("overwritten_lines")
    )


# Version-level reports ------------------------------------------------------------------


def _customer_versions_candidates(shop_customers: DataFrame, accepted: DataFrame) -> DataFrame:
    return shop_customers.select(*CUSTOMER_COLUMNS).unionByName(customer_candidates(accepted)).distinct()


def _order_versions_candidates(shop_orders: DataFrame, accepted: DataFrame) -> DataFrame:
    return shop_orders.select(*ORDER_COLUMNS).unionByName(order_candidates(accepted)).distinct()


def customer_attribute_history(shop_customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per version of a customer's attributes, in arrival order.

    A candidate opens a new version when any attribute differs from the previous
    candidate (two nulls are equal); valid_to is the next version's valid_from.
    """
    candidates = _customer_versions_candidates(shop_customers, accepted)
    bucket = time_bucket("src_ts")
    with_prev = previous_row(candidates, ["customer_id"], POSITION_COLUMNS, CUSTOMER_ATTRIBUTES, bucket)
    prev = F.col("previous")
    same = F.lit(True)
    for a in CUSTOMER_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(prev[a])
    versions = with_prev.where(prev.isNull() | ~same).drop("previous")
    with_next = number_and_next(versions, ["customer_id"], POSITION_COLUMNS, ["src_ts"], bucket, "version")
    return with_next.select(
        "customer_id",
        "version",
        *CUSTOMER_ATTRIBUTES,
        F.col("src_ts").alias("valid_from"),
        F.col("next")["src_ts"].alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def order_status_transitions(shop_orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each order, counted per pair."""
    candidates = _order_versions_candidates(shop_orders, accepted).select("order_id", "status", *POSITION_COLUMNS)
    with_prev = previous_row(candidates, ["order_id"], POSITION_COLUMNS, ["status"], time_bucket("src_ts"))
    prev_status = F.col("previous")["status"]
    changes = with_prev.where(F.col("previous").isNotNull() & ~F.col("status").eqNullSafe(prev_status))
    return changes.groupBy(prev_status.alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transition_count")
    )


def customer_country_moves(shop_customers: DataFrame, accepted: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Customers whose candidates carry two or more distinct non-null countries."""
    candidates = _customer_versions_candidates(shop_customers, accepted)
    per_customer = candidates.groupBy("customer_id").agg(
        F.count_distinct("country").alias("countries"), F.count(F.lit(1)).alias("candidates")
    )
    current = current_customers.select("customer_id", F.col("country").alias("current_country"))
    return (
        per_customer.where(F.col("countries") >= 2)
        .join(current, "customer_id", "left")
        .select("customer_id", "countries", "candidates", "current_country")
    )


def reused_order_ids(shop_orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Order ids whose versions disagree on creation time or customer."""
    candidates = _order_versions_candidates(shop_orders, accepted)
    per_order = candidates.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("created_at").alias("created_at_values"),
        F.count_distinct("customer_id").alias("customer_ids"),
    )
    return per_order.where((F.col("created_at_values") >= 2) | (F.col("customer_ids") >= 2))

"""Keyed upserts: the latest candidate per key wins, as a whole row.

A candidate is either a row of a current table, positioned by its (src_ts,
src_partition, src_offset), or something an accepted event offers, positioned by the
record's (kafka_ts, kafka_partition, kafka_offset). An upsert is the maximum by position
over the union of both, so it is associative and idempotent: redeliveries, copies and
batch boundaries cannot change the result, which is what makes the streaming job's
retries and restarts safe.

`latest_by_key` keeps the first row per key in descending position order; Spark limits
each key to one row per map task before the shuffle, so a hot key (one customer in a
tenth of all orders) reaches the reducer as one row per task, not as a tenth of the data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.schemas import (
    ARRIVAL_ORDER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    ITEM_COLUMNS,
    ITEM_KEY,
    ORDER_COLUMNS,
    ORDER_KEY,
    POSITION_COLUMNS,
)

DUPLICATE_LINES = ("last", "sum")
# Of one event's lines for a product, the later one wins.
ITEM_ORDER = [*POSITION_COLUMNS, "item_pos"]


def latest_by_key(candidates: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the candidate with the greatest `order_by` tuple, all columns kept.

    Written as `row_number() == 1` over the key: Spark plans a partial WindowGroupLimit
    before the shuffle (each map task keeps one row per key), and columns that the
    caller never reads are pruned from the scans below.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    ranked = candidates.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def _event_position() -> list[Column]:
    return [F.col(a).alias(p) for a, p in zip(ARRIVAL_ORDER, POSITION_COLUMNS)]


def arrived_by(events: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """Events whose record arrived at or before as_of (all of them when as_of is None)."""
    if as_of is None:
        return events
    return events.where(F.col("kafka_ts") <= F.lit(as_of).cast("timestamp"))


# Candidates -----------------------------------------------------------------------------


def customer_candidates(events: DataFrame) -> DataFrame:
    """The customer record each accepted event offers, at the event's position."""
    c = F.col("customer")
    return events.select(
        c["customer_id"].alias("customer_id"),
        *[c[a].alias(a) for a in CUSTOMER_ATTRIBUTES],
        *_event_position(),
    )


def order_candidates(events: DataFrame) -> DataFrame:
    """The order row each accepted event offers, at the event's position."""
    return events.select(
        "order_id",
        F.col("customer")["customer_id"].alias("customer_id"),
        "created_at",
        "currency",
        "status",
        "channel",
        "payment_method",
        "total_amount",
        *_event_position(),
    )


def item_candidates(events: DataFrame, duplicate_lines: str = "last") -> DataFrame:
    """The lines each accepted event offers, one row per line with a product_id.

    Where one event lists a product more than once:
    - "last": all its lines are offered, and the one with the largest item_pos wins when the
      latest line per key is chosen (see ITEM_ORDER);
    - "sum": they become one line with quantity and line_total summed (null if any is null, or
      if the quantity doesn't fit its column), the other fields from the last of them.
    """
    if duplicate_lines not in DUPLICATE_LINES:
        raise ValueError(f"duplicate_lines must be one of {DUPLICATE_LINES}")
    item = F.col("_item")
    fields = ["product_name", "category", "quantity", "unit_price", "line_total"]
    lines = (
        events.select("order_id", *_event_position(), F.posexplode("items").alias("item_pos", "_item"))
        .where(item["product_id"].isNotNull())
        .select("order_id", item["product_id"].alias("product_id"), "item_pos", *[item[f].alias(f) for f in fields],
                *POSITION_COLUMNS)
    )
    if duplicate_lines == "last":
        return lines

    def total(column: str) -> Column:
        return F.when(F.count(column) == F.count(F.lit(1)), F.try_sum(column)).alias(column)

    others = ["item_pos", "product_name", "category", "unit_price"]
    summed = (
        lines.dropDuplicates(["order_id", *POSITION_COLUMNS, "item_pos"])
        .groupBy("order_id", "product_id", *POSITION_COLUMNS)
        .agg(F.max_by(F.struct(*others), "item_pos").alias("_last"), total("quantity"), total("line_total"))
        .withColumn("quantity", F.col("quantity").try_cast("int"))
    )
    return summed.select("*", "_last.*").select(*lines.columns)


# Deduplication within a batch ------------------------------------------------------------


def dedupe_customers(events: DataFrame) -> DataFrame:
    """One customer row per customer_id among a batch's events: the latest arrival."""
    return latest_by_key(customer_candidates(events), CUSTOMER_KEY, POSITION_COLUMNS)


def dedupe_orders(events: DataFrame) -> DataFrame:
    """One order row per order_id among a batch's events (undoes the line explode)."""
    return latest_by_key(order_candidates(events), ORDER_KEY, POSITION_COLUMNS)


def dedupe_items(events: DataFrame, duplicate_lines: str = "last") -> DataFrame:
    """One line per (order_id, product_id) among a batch's events."""
    return latest_by_key(item_candidates(events, duplicate_lines), ITEM_KEY, ITEM_ORDER)


# Upserts --------------------------------------------------------------------------------


def upsert(
    current: DataFrame, changes: DataFrame, keys: list[str], columns: list[str], order_by: list[str] = POSITION_COLUMNS
) -> DataFrame:
    """Current table updated with change rows: per key, the latest position wins whole."""
    union = current.select(*columns).unionByName(changes.select(*columns))
    return latest_by_key(union, keys, order_by).select(*columns)


def upsert_customers(current: DataFrame, events: DataFrame) -> DataFrame:
    """Customers after applying every accepted event; attributes overwritten as sent."""
    return upsert(current, customer_candidates(events), CUSTOMER_KEY, CUSTOMER_COLUMNS)


def upsert_orders(current: DataFrame, events: DataFrame) -> DataFrame:
    """Orders after applying every accepted event; the latest arrival per order_id wins."""
    return upsert(current, order_candidates(events), ORDER_KEY, ORDER_COLUMNS)


def upsert_items(current: DataFrame, events: DataFrame, duplicate_lines: str = "last") -> DataFrame:
    """Order lines after applying every accepted event; lines are never deleted."""
    return upsert(current, item_candidates(events, duplicate_lines), ITEM_KEY, ITEM_COLUMNS, ITEM_ORDER)


def keep_latest_event_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Only the lines written by the candidate that won each order's row.

    A line stays when its position equals its order's; stale lines of earlier events,
    and the lines of an earlier use of a reused order id, drop out.
    """
    winners = orders.select("order_id", *POSITION_COLUMNS)
    return items.join(winners, ["order_id", *POSITION_COLUMNS], "left_semi")

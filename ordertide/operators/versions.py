"""What happened to each order and customer between their first and latest version.

The versions of a key are the rows an upsert chooses between: the stored row and what each
accepted event offers, in arrival order. Copies of a record are one version. Row-level
neighbours come from the bucketed helpers in `sequence`, so a hot key is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions import seconds_between
from ordertide.functions.money import CENTS, cents
from ordertide.operators.merge import customer_candidates, latest_by_key, order_candidates
from ordertide.operators.metrics import CANCELLED
from ordertide.operators.sequence import next_row, previous_row, time_bucket
from ordertide.schemas import ARRIVAL_ORDER, POSITION_COLUMNS

PLACED, PAID = "placed", "paid"


def _versions(stored: DataFrame, offered: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows and offered rows, reduced to `columns` and their position."""
    columns = [*columns, *POSITION_COLUMNS]
    return stored.select(*columns).unionByName(offered.select(*columns))


def customer_segment_changes(shop_customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per customer, how often the segment label differs from the version before (0 included).

    Labels are compared as exact text; null is a label of its own. The first version is no change.
    """
    versions = _versions(shop_customers, customer_candidates(accepted), ["customer_id", "segment"]).distinct()
    with_previous = previous_row(versions, ["customer_id"], POSITION_COLUMNS, ["segment"], time_bucket("src_ts"))
    before = F.col("previous")
    changed = before.isNotNull() & ~F.col("segment").eqNullSafe(before["segment"])
    return with_previous.groupBy("customer_id").agg(F.count_if(changed).alias("segment_changes"))


def order_lifecycle(shop_orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per order, when it was first seen, placed, paid and cancelled, and the seconds from placing to payment.

    All versions of an order id count, also where the id was used again. One partial aggregate,
    so an order with very many versions reaches its reducer as one row per task.
    """
    def first_as(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("src_ts")))

    per_order = _versions(shop_orders, order_candidates(accepted), ["order_id", "status"]).groupBy("order_id").agg(
        F.max_by("status", F.struct(*POSITION_COLUMNS)).alias("status"),
        F.min("src_ts").alias("first_seen_at"),
        first_as(PLACED).alias("placed_at"),
        first_as(PAID).alias("paid_at"),
        first_as(CANCELLED).alias("cancelled_at"),
    )
    return per_order.withColumn("seconds_to_payment", seconds_between(F.col("paid_at"), F.col("placed_at")))


def daily_revenue_restatement(shop_orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per UTC day, orders and revenue as known at its closing midnight, and as known now.

    A version created on a day is what the day's close knew of its order if it had arrived by
    then and the order's next version had not. It is current if there is no next version.
    """
    columns = ["order_id", "created_at", "status", "total_amount"]
    versions = _versions(shop_orders, order_candidates(accepted), columns).distinct()
    with_next = next_row(versions, ["order_id"], POSITION_COLUMNS, ["src_ts"], time_bucket("src_ts"))
    day = F.to_date("created_at")
    midnight = F.date_add(day, 1).cast("timestamp")
    following = F.col("next")
    states = with_next.where(F.col("created_at").isNotNull()).select(
        day.alias("order_date"),
        "status",
        cents(F.col("total_amount")).alias("amount"),
        ((F.col("src_ts") < midnight) & (following.isNull() | (following["src_ts"] >= midnight))).alias("closed"),
        following.isNull().alias("current"),
    )

    def figures(state: str) -> list[Column]:
        chosen = F.col(state)
        amount = F.sum(F.when(chosen, F.col("amount")))
        return [
            F.count_if(chosen).alias(f"{state}_orders"),
            F.coalesce(amount, F.lit(0).cast(CENTS)).alias(f"{state}_revenue"),
            F.count_if(chosen & (F.col("status") == CANCELLED)).alias(f"{state}_cancelled"),
        ]

    per_day = states.where("closed or current").groupBy("order_date").agg(*figures("closed"), *figures("current"))
    return per_day.select(
        "order_date",
        "closed_orders",
        F.col("closed_revenue").cast("double").alias("closed_revenue"),
        "closed_cancelled",
        "current_orders",
        F.col("current_revenue").cast("double").alias("current_revenue"),
        "current_cancelled",
        (F.col("current_revenue") - F.col("closed_revenue")).cast("double").alias("restatement"),
    )


def placed_waits(events: DataFrame) -> DataFrame:
    """Per order, each stretch of consecutive events with status 'placed', at the event that starts it.

    `ended_at` is the arrival of the next event with another status, null while there is none.
    Takes one row per record; returns the starting events' rows.
    """
    bucket = time_bucket("kafka_ts")
    with_previous = previous_row(events, ["order_id"], ARRIVAL_ORDER, ["status"], bucket)
    before = F.col("previous")
    turns = with_previous.where(before.isNull() | ~F.col("status").eqNullSafe(before["status"])).drop("previous")
    with_next = next_row(turns, ["order_id"], ARRIVAL_ORDER, ["kafka_ts"], bucket)
    return with_next.where(F.col("status") == PLACED).withColumn("ended_at", F.col("next")["kafka_ts"]).drop("next")


def change_feed(
    stored: DataFrame, offered: DataFrame, keys: list[str], attributes: list[str], order_by: list[str] = POSITION_COLUMNS
) -> DataFrame:
    """The rows that bring a copy of `stored` up to date with the events' `offered` rows.

    One row per key that is new ('insert') or differs in an attribute ('update'), with the names
    of the differing attributes (null for an insert) and the values after the change. Keys that
    no event touched are never compared: only the events' latest row per key joins the table.
    """
    columns = list(dict.fromkeys([*keys, *attributes, *order_by]))
    latest = latest_by_key(offered.select(*columns), keys, order_by)
    before = latest_by_key(stored.select(*columns), keys, order_by).select(
        *keys, F.struct(*attributes, F.struct(*order_by).alias("position")).alias("_before")
    )
    old = F.col("_before")
    names = F.array(*[F.when(~F.col(a).eqNullSafe(old[a]), F.lit(a)) for a in attributes])
    joined = latest.join(before, keys, "left").where(old.isNull() | (F.struct(*order_by) > old["position"]))
    changes = joined.select(
        *keys,
        F.when(old.isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(old.isNotNull(), F.array_compact(names)).alias("changed_columns"),
        *attributes,
    )
    return changes.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))

"""What customers do over time: where they ordered from, in which sittings, and what together."""

from __future__ import annotations

from datetime import timedelta
from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import seconds_between
from ordertide.functions.money import cents_sum
from ordertide.operators.merge import customer_candidates, order_candidates
from ordertide.operators.sequence import carry_forward, previous_row, time_bucket
from ordertide.schemas import POSITION_COLUMNS


def revenue_by_country_at_order(shop_customers: DataFrame, shop_orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Current orders and revenue per country that the customer had when the order first came in.

    The country is that of the customer's latest record up to the order's first position; a customer
    who is only known from later on has the country of their first record. Countries are taken as
    sent, null included. Records and orders of one customer are matched within short spans of
    time, so a customer with very many of them is spread over tasks.
    """
    position = F.struct(*POSITION_COLUMNS)
    columns = ["order_id", "customer_id", "total_amount", *POSITION_COLUMNS]
    versions = shop_orders.select(*columns).unionByName(order_candidates(accepted).select(*columns))
    orders = versions.groupBy("order_id").agg(
        F.min(position).alias("first"), F.max_by(F.struct("customer_id", "total_amount"), position).alias("now"))

    columns = ["customer_id", "country", *POSITION_COLUMNS]
    records = shop_customers.select(*columns).unionByName(customer_candidates(accepted).select(*columns))
    known = F.struct("country").alias("known")
    earliest = records.groupBy("customer_id").agg(F.min_by(F.struct("country"), position).alias("known"))
    always = F.struct(F.lit("0001-01-01").cast("timestamp"), F.lit(0), F.lit(0).cast("bigint"))
    nothing = F.lit(None).cast("double").alias("total_amount")
    rows = (
        orders.select("now.customer_id", F.lit(None).cast("struct<country:string>").alias("known"),
                      *[F.col("first")[c].alias(c) for c in POSITION_COLUMNS], F.lit(1).alias("is_order"), "now.total_amount")
        .unionByName(records.select("customer_id", known, *POSITION_COLUMNS, F.lit(0).alias("is_order"), nothing))
        .unionByName(earliest.select(
            "customer_id", "known", *[always[f"col{k + 1}"].alias(c) for k, c in enumerate(POSITION_COLUMNS)],
            F.lit(0).alias("is_order"), nothing))
    )
    placed = carry_forward(
        rows, ["customer_id"], [*POSITION_COLUMNS, "is_order"], "known", time_bucket("src_ts"), "then")
    return placed.where("is_order = 1").groupBy(F.col("then.country").alias("country")).agg(
        F.count("*").alias("order_count"), cents_sum(F.col("total_amount")).alias("revenue"))


def buying_sessions(orders: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Runs of a customer's orders, each created at most `gap` after the one before.

    Returns customer_id, session_start, session_end, order_count and revenue. Orders without a
    customer or time are left out.
    """
    day = time_bucket("created_at", "day")
    dated = orders.where("customer_id is not null and created_at is not null").select(
        "customer_id", "created_at", "order_id", "total_amount")
    order = ["created_at", "order_id"]
    followed = previous_row(dated, ["customer_id"], order, ["created_at"], day)
    waited = seconds_between(F.col("created_at"), F.col("previous")["created_at"])
    starts = F.col("previous").isNull() | (waited > gap.total_seconds())
    started = followed.withColumn("start", F.when(starts, F.col("created_at"))).drop("previous")
    return carry_forward(started, ["customer_id"], order, "start", day, "session_start").groupBy(
        "customer_id", "session_start").agg(
        F.max("created_at").alias("session_end"), F.count("*").alias("order_count"),
        cents_sum(F.col("total_amount")).alias("revenue"))


def frequent_product_sets(baskets: DataFrame, least_share: str = "0.005", least_products: int = 3) -> DataFrame:
    """Sets of products that at least `least_share` of all baskets hold, with no limit on their size.

    baskets: a stored table with one array of distinct `products` per order; it is read twice.
    Returns products (sorted), order_count and support (its share of the baskets).
    """
    n = baskets.count()
    least = max(1, int((Decimal(least_share) * n).to_integral_value(ROUND_CEILING)))
    # Half an order less: the miner rounds up what it gets, whatever the last bits of the quotient.
    found = FPGrowth(itemsCol="products", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    return found.where(F.size("items") >= least_products).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("order_count"), (F.col("freq") / n).alias("support"))


def order_baskets(items: DataFrame) -> DataFrame:
    """The distinct products of every order with lines."""
    return items.groupBy("order_id").agg(F.collect_set("product_id").alias("products")).select("products")

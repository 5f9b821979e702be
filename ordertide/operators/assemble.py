"""Relational rows to nested order messages: the inverse of parsing.

Lines are priced in exact decimal (unit_price × quantity, rounded half-up to cents per
line) and totalled from the unrounded products, rounded once. Each order's lines are
gathered into an array ordered by item_pos; an order has at most a few hundred lines,
so the array is bounded by the order, not by the data. Customers are attached by a left
join on customer_id; customers with very many orders are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import half_up_cents, iso_timestamp
from ordertide.functions.money import CENTS, exact_product
from ordertide.operators.joins import join_dimension


def price_lines(items: DataFrame) -> DataFrame:
    """Add `exact_total` (price × quantity, exact) and `line_total` (that, to cents)."""
    exact = exact_product(F.col("unit_price"), F.col("quantity"))
    return items.withColumn("exact_total", exact).withColumn("line_total", half_up_cents(exact))


def nest_items(priced: DataFrame) -> DataFrame:
    """Per order: its lines as an array ordered by item_pos, and the order total."""
    line = F.struct(
        F.col("item_pos"),
        F.struct(
            "product_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            "line_total",
        ).alias("line"),
    )
    per_order = priced.groupBy("order_id").agg(
        F.array_sort(F.collect_list(line)).alias("_lines"),
        half_up_cents(F.sum("exact_total")).alias("total_amount"),
    )
    return per_order.select(
        "order_id", F.transform("_lines", lambda x: x["line"]).alias("items"), "total_amount"
    )


def nest_customer(customers: DataFrame) -> DataFrame:
    """customer_id and the seven-field customer record."""
    return customers.select(
        "customer_id",
        F.struct("customer_id", "full_name", "email", "country", "device", "segment", "age").alias("customer"),
    )


def assemble_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One nested event per order row, with customer, ordered items and total."""
    nested = nest_items(price_lines(items))
    header = orders.select("order_id", "customer_id", "created_at", "currency", "status", "channel", "payment_method")
    return order_events(
        join_dimension(header.join(nested, "order_id", "left"), nest_customer(customers), "customer_id", "left")
    )


def order_events(joined: DataFrame) -> DataFrame:
    """Events from order headers with their customer record, items and total; no items give [] and 0."""
    has_lines = F.col("items").isNotNull()
    empty_items = F.array().cast(joined.schema["items"].dataType)
    return joined.select(
        "order_id",
        iso_timestamp(F.col("created_at")).alias("created_at"),
        "currency",
        "status",
        "channel",
        "payment_method",
        "customer",
        F.when(has_lines, F.col("items")).otherwise(empty_items).alias("items"),
        F.when(has_lines, F.col("total_amount")).otherwise(F.lit(0).cast(CENTS)).alias("total_amount"),
    )


def encode_orders(events: DataFrame) -> DataFrame:
    """Events to (order_id, value): UTF-8 JSON text of the whole event as bytes."""
    return events.select("order_id", F.to_json(F.struct(*events.columns)).cast("binary").alias("value"))


def publish_orders(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None, topic: str = "orders") -> None:
    """Publish (order_id, value) messages: to a Kafka topic keyed by order_id, or to a new
    Parquet folder (which must not exist yet)."""
    if kafka_servers is not None:
        (
            messages.select(F.col("order_id").cast("binary").alias("key"), "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
    elif path is not None:
        messages.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("give a folder path or Kafka servers")

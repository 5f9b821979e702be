"""Publishing tables as order messages, one per order: the current tables, or another shop's database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import shop_history
from ordertide.operators.assemble import assemble_orders, encode_orders, publish_orders
from ordertide.operators.parse import classify_messages, parse_orders
from ordertide.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from ordertide.session import new_work_dir, use_utc
from ordertide.sources import tables


def order_messages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, value) for every row of shop_orders, assembled with its customer and lines."""
    use_utc(spark)
    events = assemble_orders(
        tables.read_orders(spark, root), tables.read_customers(spark, root), tables.read_items(spark, root)
    )
    return encode_orders(events)


def publish_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write one message per order to a folder and return what was written."""
    path = new_work_dir(spark, "published-orders")
    publish_orders(order_messages_from_tables(spark, root), path=path)
    return spark.read.parquet(path)


def import_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of a shop database (orders, customer, nation, lineitem, part) as order messages.

    Orders without a customer or date are written to a folder of their own. Returns the events
    read back from the messages, as the order job will parse them.
    """
    use_utc(spark)
    shop = {t: spark.read.parquet(tables.table_path(root, t)) for t in ("orders", "customer", "nation", "lineitem", "part")}
    complete, others = shop_history.complete_orders(shop.pop("orders"))
    others.write.parquet(new_work_dir(spark, "orders-set-aside"))
    path = new_work_dir(spark, "imported-orders")
    publish_orders(encode_orders(shop_history.history_events(complete, **shop)), path=path)
    unsent = {f.name: F.lit(None).cast(f.dataType) for f in MESSAGE_SCHEMA if f.name != "value"}
    return parse_orders(classify_messages(spark.read.parquet(path).select("value").withColumns(unsent))).select(
        *EVENT_SCHEMA.fieldNames()
    )

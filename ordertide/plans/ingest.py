"""Batch jobs from raw order messages to typed events, rejects and current tables.

Each job takes (spark, root), where root holds `order_messages` and the starting tables
as Parquet. Jobs that maintain a table write it under the session's shared checkpoint
folder and return the written table, which also cuts the lineage for later readers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import merge, parse
from ordertide.plans.current import current_tables, load_sources, written
from ordertide.schemas import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS
from ordertide.session import checkpoint_root, new_work_dir
from ordertide.sources.snapshots import read_snapshot_table, write_snapshot_set

# The instant the as-of audits are taken at by default.
DEFAULT_AS_OF = "2026-04-01 00:00:00"


def parse_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed nested events, one per record that is a JSON object."""
    sources = load_sources(spark, root)
    return parse.one_per_record(parse.parse_orders(sources.classified))


def order_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot feed the order tables, each once, with the first reason; written, then returned."""
    sources = load_sources(spark, root)
    return written(spark, parse.one_per_record(parse.rejected_records(sources.classified)), "rejects")


def flatten_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of each accepted event, header and customer repeated."""
    sources = load_sources(spark, root)
    events = parse.one_per_record(sources.accepted)
    return parse.flatten_orders(events)


def merge_orders_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current orders table after every accepted event; written, then returned."""
    orders = current_tables(load_sources(spark, root)).orders
    return written(spark, orders.select(*ORDER_COLUMNS), "orders")


def merge_customers_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current customers table after every accepted event; written, then returned."""
    customers = current_tables(load_sources(spark, root)).customers
    return written(spark, customers.select(*CUSTOMER_COLUMNS), "customers")


def merge_order_items_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current order lines after every accepted event; written, then returned."""
    items = current_tables(load_sources(spark, root)).items
    return written(spark, items.select(*ITEM_COLUMNS), "order_items")


def merge_order_items_replace_stale(spark: SparkSession, root: str) -> DataFrame:
    """Order lines where each order keeps only the lines of its winning event."""
    return current_tables(load_sources(spark, root), stale_lines="replace").items.select(*ITEM_COLUMNS)


def merge_order_items_summed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines where a product listed twice in one event is one summed line."""
    return current_tables(load_sources(spark, root), duplicate_lines="sum").items.select(*ITEM_COLUMNS)


def orders_as_of(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The orders table as it stood once every record up to `as_of` had arrived."""
    return current_tables(load_sources(spark, root), as_of=as_of).orders.select(*ORDER_COLUMNS)


def customers_as_of(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The customers table as it stood once every record up to `as_of` had arrived."""
    return current_tables(load_sources(spark, root), as_of=as_of).customers.select(*CUSTOMER_COLUMNS)


def rebuild_tables(spark: SparkSession, root: str, out_root: str) -> str:
    """Replay the whole message history onto empty tables and publish the four tables.

    Writes customers, orders, order_items and rejects as one new version under
    `out_root` and replaces any earlier rebuild whole. Returns the version id.
    """
    sources = load_sources(spark, root, empty_start=True)
    checkpoint_root(spark)
    # Four tables derive from the same parsed records: parse once, into the shared
    # checkpoint folder (which also survives the loss of executors).
    classified = sources.classified.checkpoint(eager=True)
    accepted = parse.accepted_events(classified)
    customers = merge.upsert_customers(sources.customers, accepted)
    orders = merge.upsert_orders(sources.orders, accepted)
    items = merge.upsert_items(sources.items, accepted)
    rejects = parse.one_per_record(parse.rejected_records(classified))
    return write_snapshot_set(
        spark,
        out_root,
        {
            "customers": customers.select(*CUSTOMER_COLUMNS),
            "orders": orders.select(*ORDER_COLUMNS),
            "order_items": items.select(*ITEM_COLUMNS),
            "rejects": rejects,
        },
    )


def rebuild_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all four tables from the messages alone; returns the rebuilt orders."""
    out_root = new_work_dir(spark, "rebuild")
    rebuild_tables(spark, root, out_root)
    return read_snapshot_table(spark, out_root, "orders")

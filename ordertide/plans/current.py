"""The current order tables as of the whole message history, built from a table folder.

Every dashboard metric reads the current tables: the starting tables (shop_customers,
shop_orders, shop_order_items) with every accepted order event applied by keyed upsert.
The streaming job keeps the same tables incrementally; this is the batch definition
they must equal.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import merge
from ordertide.operators.parse import accepted_events, balance_partitions, classify_messages
from ordertide.session import new_work_dir, use_utc
from ordertide.sources import tables


@dataclass(frozen=True)
class OrderSources:
    """The raw inputs: message records and the starting current tables."""

    messages: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    @property
    def classified(self) -> DataFrame:
        return classify_messages(self.messages)

    @property
    def accepted(self) -> DataFrame:
        return accepted_events(self.classified)


def load_sources(spark: SparkSession, root: str, *, empty_start: bool = False) -> OrderSources:
    """Read the message table and the starting tables; `empty_start` starts from nothing."""
    use_utc(spark)
    customers = tables.read_customers(spark, root)
    orders = tables.read_orders(spark, root)
    items = tables.read_items(spark, root)
    if empty_start:
        nothing = F.lit(False)
        customers, orders, items = customers.where(nothing), orders.where(nothing), items.where(nothing)
    messages = balance_partitions(tables.read_messages(spark, root), spark.sparkContext.defaultParallelism)
    return OrderSources(messages, customers, orders, items)


@dataclass(frozen=True)
class CurrentTables:
    customers: DataFrame
    orders: DataFrame
    items: DataFrame


def current_tables(
    sources: OrderSources,
    *,
    as_of: datetime | str | None = None,
    duplicate_lines: str = "last",
    stale_lines: str = "keep",
) -> CurrentTables:
    """Customers, orders and order lines after applying the accepted events.

    as_of: apply only records that arrived at or before this instant.
    duplicate_lines: "last" (a repeated product's later line overwrites) or "sum".
    stale_lines: "keep" (lines are never deleted) or "replace" (an order keeps only the
    lines of the candidate that won its order row).
    """
    if stale_lines not in ("keep", "replace"):
        raise ValueError("stale_lines must be 'keep' or 'replace'")
    events = merge.arrived_by(sources.accepted, as_of)
    customers = merge.upsert_customers(sources.customers, events)
    orders = merge.upsert_orders(sources.orders, events)
    items = merge.upsert_items(sources.items, events, duplicate_lines)
    if stale_lines == "replace":
        items = merge.keep_latest_event_lines(items, orders)
    return CurrentTables(customers, orders, items)


def load_current(spark: SparkSession, root: str, **options) -> CurrentTables:
    """Shortcut: read a table folder and build its current tables."""
    return current_tables(load_sources(spark, root), **options)


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as a table in the shared checkpoint folder and read it back.

    Used where a job reads the same derived table several times (as the hot-key split
    of a join does), so it is computed once and its lineage is cut.
    """
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

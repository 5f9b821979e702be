"""Dashboard metrics kept current while the order job streams.

After a batch commits, the chosen metrics are recomputed from the store's current
tables and written as a snapshot under `<store>/metrics/<name>/run=<r>/batch=<b>`,
followed by a marker; readers take the most recent marked snapshot. Because metrics are
recomputed from the keyed tables, an order that moves to another hour or customer is
counted once, in its latest place, whatever the batch boundaries. Recomputing scans the
current tables, so `every` sets how many batches pass between refreshes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import metrics
from ordertide.operators.habits import buying_sessions
from ordertide.streaming.ingest import ARRIVALS, order_store
from ordertide.streaming.store import BatchRef, BatchStore

MetricFn = Callable[["StoreTables"], DataFrame]


class StoreTables:
    """The tables of a store's present state, plus its rejects and arrivals, read lazily."""

    def __init__(self, store: BatchStore, countries: DataFrame | None = None):
        self._store = store
        self._at = store.snapshot()
        self._cache: dict[str, DataFrame] = {}
        self.countries = countries

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._store.table(name, at=self._at)
        return self._cache[name]

    customers = property(lambda self: self._get("customers"))
    orders = property(lambda self: self._get("orders"))
    items = property(lambda self: self._get("order_items"))
    rejects = property(lambda self: self._get("rejects"))
    arrivals = property(lambda self: self._get(ARRIVALS))


def reject_rate_by_day(arrivals: DataFrame) -> DataFrame:
    """Per UTC arrival day: distinct records, rejected records and their ratio."""
    return (
        arrivals.groupBy(F.to_date("kafka_ts").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("rejected")).alias("rejected"))
        .withColumn("reject_rate", F.try_divide(F.col("rejected"), F.col("records")).cast("double"))
    )


def order_counts_by_channel_payment(orders: DataFrame) -> DataFrame:
    return orders.groupBy("channel", "payment_method").agg(F.count(F.lit(1)).alias("order_count"))


def dashboard_metrics(as_of: date | str | None = None) -> dict[str, MetricFn]:
    """The eight dashboard tiles. The AOV tile shows `as_of`, today (UTC) by default."""

    def aov(t: StoreTables) -> DataFrame:
        day = as_of if as_of is not None else datetime.now(UTC).date().isoformat()
        return metrics.average_order_value_day(t.orders, day)

    def by_country(t: StoreTables) -> DataFrame:
        if t.countries is None:
            raise ValueError("orders_by_country needs the countries table")
        return metrics.orders_by_country(t.orders, t.customers, t.countries)

    return {
        "orders_per_hour": lambda t: metrics.orders_per_hour(t.orders),
        "revenue_by_category": lambda t: metrics.revenue_by_category(t.items),
        "average_order_value": aov,
        "returning_customer_rate": lambda t: metrics.returning_customer_rate(t.orders),
        "orders_by_payment_method": lambda t: metrics.orders_by_payment_method(t.orders),
        "orders_by_channel": lambda t: metrics.orders_by_channel(t.orders),
        "orders_by_country": by_country,
        "price_vs_quantity": lambda t: metrics.price_vs_quantity(t.items),
    }


LIVE_METRICS: dict[str, MetricFn] = {
    "orders_per_hour": lambda t: metrics.orders_per_hour(t.orders),
    "revenue_by_category": lambda t: metrics.revenue_by_category(t.items),
    "order_counts": lambda t: order_counts_by_channel_payment(t.orders),
    "reject_rate": lambda t: reject_rate_by_day(t.arrivals),
    "buying_sessions": lambda t: buying_sessions(t.orders),
}


def metric_refresher(
    chosen: dict[str, MetricFn], every: int = 1, countries: DataFrame | None = None
) -> Callable[[BatchStore, BatchRef], None]:
    """A refresh hook for `start_order_ingest` that snapshots `chosen` metrics."""

    def refresh(store: BatchStore, ref: BatchRef) -> None:
        if ref.batch % every:
            return
        tables = StoreTables(store, countries)
        snapshot = f"run={ref.run}/batch={ref.batch}/attempt={ref.attempt}"
        for name, fn in chosen.items():
            fn(tables).write.mode("errorifexists").parquet(f"{store.root}/metrics/{name}/{snapshot}")
        marker = store.spark.range(1).select(
            F.lit(snapshot).alias("snapshot"), F.current_timestamp().alias("refreshed_at")
        )
        marker.coalesce(1).write.mode("errorifexists").json(f"{store.root}/metrics/_refreshed/{snapshot}")

    return refresh


def read_live_metric(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The most recently refreshed snapshot of one live metric."""
    root = store_root.rstrip("/")
    try:
        markers = spark.read.schema("snapshot string, refreshed_at timestamp").option(
            "recursiveFileLookup", "true"
        ).json(f"{root}/metrics/_refreshed")
        latest = markers.orderBy(F.col("refreshed_at").desc(), F.col("snapshot").desc()).first()
    except AnalysisException:
        latest = None
    if latest is None:
        raise FileNotFoundError(f"no refreshed snapshot of {name} under {root}")
    return spark.read.parquet(f"{root}/metrics/{name}/{latest['snapshot']}")


def store_tables(spark: SparkSession, store_root: str, countries: DataFrame | None = None) -> StoreTables:
    return StoreTables(order_store(spark, store_root), countries)

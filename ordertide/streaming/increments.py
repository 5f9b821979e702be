"""Live metrics maintained from per-batch deltas instead of full recomputation.

For each micro-batch, the keys it changes are looked up in the committed current table:
every stored version is semi-joined with the batch's keys before the latest row per key
is chosen, so the stored table is scanned with a broadcast key filter but never
shuffled. Each changed key then contributes
its new row's measures with sign +1 and its previous row's with sign −1; summed per
metric group, these deltas are written as a batch table of the store and committed with
the batch. A metric is the sum of its deltas. An order that moves to another hour or
customer leaves its old group and joins its new one, so nothing is counted twice, and a
retried batch replaces its own deltas.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import cents
from ordertide.operators.merge import latest_by_key
from ordertide.streaming.store import BatchStore, Snapshot, TableSpec

SUM_CENTS = "decimal(38,2)"


@dataclass(frozen=True)
class Increment:
    """A metric kept by deltas: groups and measures computed from rows of `source`."""

    name: str
    source: str
    groups: dict[str, Callable[[], Column]]
    measures: dict[str, Callable[[], Column]]
    types: dict[str, str]
    counts_rows: str
    rows: Callable[[], Column] = lambda: F.lit(True)

    @property
    def spec(self) -> TableSpec:
        columns = [*self.groups, *self.measures]
        ddl = ", ".join(f"{c} {self.types[c]}" for c in columns)
        return TableSpec(list(self.groups), columns, [], ddl, "sum", tuple(self.measures))


# Orders per customer, which other metrics build on.
CUSTOMER_ORDERS = "customer_orders"

INCREMENTS = {
    CUSTOMER_ORDERS: Increment(
        CUSTOMER_ORDERS,
        "orders",
        {"customer_id": lambda: F.col("customer_id")},
        {"order_count": lambda: F.lit(1).cast("bigint")},
        {"customer_id": "string", "order_count": "bigint"},
        "order_count",
    ),
    "orders_per_hour": Increment(
        "orders_per_hour",
        "orders",
        {"hour": lambda: F.date_trunc("hour", "created_at")},
        {"order_count": lambda: F.lit(1).cast("bigint")},
        {"hour": "timestamp", "order_count": "bigint"},
        "order_count",
        rows=lambda: F.col("created_at").isNotNull(),
    ),
    "order_counts": Increment(
        "order_counts",
        "orders",
        {"channel": lambda: F.col("channel"), "payment_method": lambda: F.col("payment_method")},
        {"order_count": lambda: F.lit(1).cast("bigint")},
        {"channel": "string", "payment_method": "string", "order_count": "bigint"},
        "order_count",
    ),
    "revenue_by_category": Increment(
        "revenue_by_category",
        "order_items",
        {"category": lambda: F.col("category")},
        {
            "revenue_cents": lambda: F.coalesce(cents(F.col("line_total")), F.lit(0)).cast(SUM_CENTS),
            "line_count": lambda: F.lit(1).cast("bigint"),
        },
        {"category": "string", "revenue_cents": SUM_CENTS, "line_count": "bigint"},
        "line_count",
    ),
    "reject_rate": Increment(
        "reject_rate",
        "arrivals",
        {"arrival_date": lambda: F.to_date("kafka_ts")},
        {
            "records": lambda: F.lit(1).cast("bigint"),
            "rejected": lambda: F.col("rejected").cast("bigint"),
        },
        {"arrival_date": "date", "records": "bigint", "rejected": "bigint"},
        "records",
    ),
}


def metric_table(name: str) -> str:
    return f"metric_{name}"


def metric_specs(names) -> dict[str, TableSpec]:
    return {metric_table(n): INCREMENTS[n].spec for n in names}


def contributions(rows: DataFrame, inc: Increment, sign: int) -> DataFrame:
    """Per metric group, the measures of `rows` times `sign`."""
    return (
        rows.where(inc.rows())
        .groupBy(*[g().alias(n) for n, g in inc.groups.items()])
        .agg(*[(F.sum(m()) * F.lit(sign)).cast(_type(inc, n)).alias(n) for n, m in inc.measures.items()])
    )


def _type(inc: Increment, column: str) -> str:
    return inc.types[column]


def batch_delta(store: BatchStore, inc: Increment, changes: DataFrame, before: Snapshot) -> DataFrame:
    """The change of one metric caused by one batch's changes to its source table as it was `before`."""
    spec = store.tables[inc.source]
    keys = changes.select(*spec.keys).distinct()
    previous = store.table(inc.source, keys=keys, at=before)
    current = latest_by_key(previous.unionByName(changes.select(*spec.columns)), spec.keys, spec.order_by)
    both = contributions(current, inc, 1).unionByName(contributions(previous, inc, -1))
    return both.groupBy(*inc.groups).agg(*[F.sum(n).cast(_type(inc, n)).alias(n) for n in inc.measures])


def starting_values(inc: Increment, source_rows: DataFrame) -> DataFrame:
    """The metric over a starting table (one row per key)."""
    return contributions(source_rows, inc, 1)


def read_metric(store: BatchStore, name: str) -> DataFrame:
    """The current value of an incrementally kept metric, one row per non-empty group."""
    inc = INCREMENTS[name]
    totals = store.table(metric_table(name)).where(F.col(inc.counts_rows) > 0)
    if name == "revenue_by_category":
        return totals.select("category", F.col("revenue_cents").cast("double").alias("revenue"))
    if name == "reject_rate":
        return totals.withColumn("reject_rate", F.try_divide(F.col("rejected"), F.col("records")).cast("double"))
    return totals

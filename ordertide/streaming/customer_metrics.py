"""Live metrics that depend on how many orders each customer has.

A batch changes orders and customers. Its changes to the number of orders per customer are kept
by `increments`. For the customers it touches, these metrics compare the orders and the country
before the batch with those after it, and add up the differences per group. So a customer who moves
takes all their orders along, and an order that changes hands counts only for its new customer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.merge import latest_by_key
from ordertide.schemas import CUSTOMER_COLUMNS, CUSTOMER_KEY, POSITION_COLUMNS
from ordertide.streaming.increments import CUSTOMER_ORDERS, INCREMENTS, contributions, metric_table
from ordertide.streaming.store import BatchRef, BatchStore, Snapshot, TableSpec


@dataclass(frozen=True)
class CustomerMetric:
    """A sum over changed customers: rows (customer_id, n, country, sign) to changes of the stored groups."""

    spec: TableSpec
    change: Callable[[DataFrame], DataFrame]
    read: Callable[[DataFrame], DataFrame]


def _returning_change(states: DataFrame) -> DataFrame:
    def counted(least: int):
        return F.coalesce(F.sum(F.when(F.col("n") >= least, F.col("sign"))), F.lit(0)).cast("bigint")

    return states.where("customer_id is not null").agg(counted(1).alias("customers"), counted(2).alias("returning_customers"))


def _returning_rate(totals: DataFrame) -> DataFrame:
    rate = F.try_divide(F.col("returning_customers"), F.col("customers")).cast("double")
    return totals.select("customers", "returning_customers", rate.alias("rate"))


def _country_change(states: DataFrame) -> DataFrame:
    changes = states.groupBy("country").agg(F.sum(F.col("n") * F.col("sign")).cast("bigint").alias("order_count"))
    return changes.where("order_count <> 0")


CUSTOMER_METRICS = {
    "returning_customer_rate": CustomerMetric(
        TableSpec([], ["customers", "returning_customers"], [], "customers bigint, returning_customers bigint", "sum",
                  ("customers", "returning_customers")),
        _returning_change, _returning_rate),
    "orders_by_customer_country": CustomerMetric(
        TableSpec(["country"], ["country", "order_count"], [], "country string, order_count bigint", "sum", ("order_count",)),
        _country_change, lambda totals: totals.where("order_count > 0")),
}


def _states(counts: DataFrame, customers: DataFrame, sign: int) -> DataFrame:
    return counts.join(customers.select("customer_id", "country"), "customer_id", "left").select(
        "customer_id", F.col("order_count").alias("n"), "country", F.lit(sign).alias("sign"))


def starting_customer_values(metric: CustomerMetric, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The metric over starting tables."""
    return metric.change(_states(contributions(orders, INCREMENTS[CUSTOMER_ORDERS], 1), customers, 1))


def customer_states(store: BatchStore, ref: BatchRef, before: Snapshot) -> DataFrame:
    """The touched customers' orders and country before an attempt's changes (sign -1) and after them (1).

    Takes the attempt's written changes to the customers and to the orders per customer.
    """

    def written(name: str) -> DataFrame:
        return store.spark.read.schema(store.tables[name].ddl).parquet(store.batch_path(name, ref))

    counts, customers = written(metric_table(CUSTOMER_ORDERS)), written("customers")
    touched = counts.select("customer_id").union(customers.select("customer_id")).distinct()
    old_counts = store.table(metric_table(CUSTOMER_ORDERS), keys=touched, at=before)
    old_customers = store.table("customers", keys=touched, at=before)
    new_counts = old_counts.unionByName(counts).groupBy("customer_id").agg(F.sum("order_count").alias("order_count"))
    new_customers = latest_by_key(
        old_customers.unionByName(customers.select(*CUSTOMER_COLUMNS)), CUSTOMER_KEY, POSITION_COLUMNS)
    return _states(old_counts, old_customers, -1).unionByName(_states(new_counts, new_customers, 1))

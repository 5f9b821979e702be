"""Audit and approximate-metric jobs: (spark, root) → DataFrame.

Record-level audits read only the raw message table; version-level audits compare the
candidates the upserts choose between; approximate metrics read the current tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import approx, audit, integrity, merge, versions
from ordertide.operators.parse import one_per_record
from ordertide.plans.current import current_tables, load_current, load_sources, written
from ordertide.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    ITEM_ATTRIBUTES,
    ITEM_KEY,
    ORDER_ATTRIBUTES,
    ORDER_KEY,
)
from ordertide.session import checkpoint_root


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.reject_summary(load_sources(spark, root).classified)


def offset_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.offset_coverage(load_sources(spark, root).messages)


def schema_drift_fields(spark: SparkSession, root: str) -> DataFrame:
    return audit.schema_drift_fields(load_sources(spark, root).messages)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_arrivals(load_sources(spark, root).accepted)


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.redeliveries(load_sources(spark, root).messages)


def customer_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    sources = load_sources(spark, root)
    return audit.customer_attribute_history(sources.customers, sources.accepted)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    sources = load_sources(spark, root)
    return audit.order_status_transitions(sources.orders, sources.accepted)


def customer_country_moves(spark: SparkSession, root: str) -> DataFrame:
    sources = load_sources(spark, root)
    current = current_tables(sources)
    return audit.customer_country_moves(sources.customers, sources.accepted, current.customers)


def reused_order_ids(spark: SparkSession, root: str) -> DataFrame:
    sources = load_sources(spark, root)
    return audit.reused_order_ids(sources.orders, sources.accepted)


def approx_distinct_customers_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_per_day(load_current(spark, root).orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(load_current(spark, root).orders)


def approx_order_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_latency_quantiles(one_per_record(load_sources(spark, root).accepted))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return approx.approx_top_products(load_current(spark, root).items)


def stale_order_lines(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return audit.stale_order_lines(current.items, current.orders)


def repeated_product_lines(spark: SparkSession, root: str) -> DataFrame:
    return audit.repeated_product_lines(load_sources(spark, root).accepted)


def customer_segment_changes(spark: SparkSession, root: str) -> DataFrame:
    sources = load_sources(spark, root)
    return versions.customer_segment_changes(sources.customers, sources.accepted)


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    sources = load_sources(spark, root)
    return versions.order_lifecycle(sources.orders, sources.accepted)


def daily_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    sources = load_sources(spark, root)
    return versions.daily_revenue_restatement(sources.orders, sources.accepted)


def change_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """What the messages changed in customers, orders and order_items, each feed written once."""
    sources = load_sources(spark, root)
    checkpoint_root(spark)
    accepted = sources.accepted.drop("value").checkpoint(eager=True)
    feeds = {
        "customers": versions.change_feed(
            sources.customers, merge.customer_candidates(accepted), CUSTOMER_KEY, CUSTOMER_ATTRIBUTES
        ),
        "orders": versions.change_feed(
            sources.orders, merge.order_candidates(accepted), ORDER_KEY, ORDER_ATTRIBUTES
        ),
        "order_items": versions.change_feed(
            sources.items, merge.item_candidates(accepted), ITEM_KEY, ITEM_ATTRIBUTES, merge.ITEM_ORDER
        ),
    }
    return {name: written(spark, feed, f"{name}-changes") for name, feed in feeds.items()}


def order_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the three change feeds; returns that of the orders."""
    return change_feeds(spark, root)["orders"]


def audit_order_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Check the current tables: the counts per rule, and every failing row's key with its rule."""
    current = load_current(spark, root)
    customers = written(spark, current.customers.select("customer_id"), "customer-ids")
    orders = written(spark, current.orders, "orders")
    items = written(
        spark, current.items.select("order_id", "product_id", "quantity", "unit_price", "line_total"), "order-items"
    )
    checks = [
        (integrity.check_customers(customers), integrity.CUSTOMER_RULES),
        (integrity.check_orders(orders, customers, items), integrity.ORDER_RULES),
        (integrity.check_lines(items, orders), integrity.LINE_RULES),
    ]
    checked = [(written(spark, rows, "checked"), rules) for rows, rules in checks]
    counts = [integrity.rule_counts(rows, rules) for rows, rules in checked]
    failed = [integrity.failures(rows) for rows, _ in checked]
    return (
        reduce(DataFrame.unionByName, counts),
        written(spark, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), failed), "failed-rows"),
    )


def order_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows checked and failed per rule; the failing rows are written beside."""
    return audit_order_tables(spark, root)[0]

"""Dashboard and business metric jobs: (spark, root) → DataFrame.

Each job builds the current tables from `root` (starting tables plus every accepted
order event) and computes one metric. Catalyst prunes the merge down to the columns the
metric reads, so a metric over orders never touches order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import metrics
from ordertide.plans.current import load_current, written
from ordertide.sources import tables

# Parameters of the dashboard tiles as the jobs run them by default.
AOV_DAY = "2026-04-15"
REPEAT_RANGE_START = "2026-03-01 00:00:00"
REPEAT_RANGE_END = "2026-04-01 00:00:00"
CHOSEN_AOV_DAY = "2026-03-15"


def orders_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_per_hour(load_current(spark, root).orders)


def orders_per_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_per_hour_of_day(load_current(spark, root).orders)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_category(load_current(spark, root).items)


def revenue_by_category_statuses(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.revenue_by_category(current.items, current.orders, statuses=metrics.DEFAULT_STATUSES)


def revenue_by_category_summed_lines(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_category(load_current(spark, root, duplicate_lines="sum").items)


def revenue_by_category_replace_stale(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_category(load_current(spark, root, stale_lines="replace").items)


def average_order_value_day(spark: SparkSession, root: str, as_of: str = AOV_DAY) -> DataFrame:
    return metrics.average_order_value_day(load_current(spark, root).orders, as_of)


def returning_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.returning_customer_rate(load_current(spark, root).orders)


def returning_customer_rate_segment(spark: SparkSession, root: str) -> DataFrame:
    return metrics.returning_customer_rate_segment(load_current(spark, root).customers)


def returning_customer_rate_range(
    spark: SparkSession, root: str, start: str = REPEAT_RANGE_START, end: str = REPEAT_RANGE_END
) -> DataFrame:
    return metrics.returning_customer_rate(load_current(spark, root).orders, start=start, end=end)


def orders_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_by_payment_method(load_current(spark, root).orders)


def orders_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_by_channel(load_current(spark, root).orders)


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_by_status(load_current(spark, root).orders)


def orders_by_country(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.orders_by_country(current.orders, current.customers, tables.read_countries(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.revenue_by_country(current.orders, current.customers, tables.read_countries(spark, root))


def price_vs_quantity(spark: SparkSession, root: str) -> DataFrame:
    return metrics.price_vs_quantity(load_current(spark, root).items)


def daily_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_order_summary(load_current(spark, root).orders)


def revenue_by_category_per_day(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.revenue_by_category_per_day(current.items, current.orders)


def hourly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.hourly_revenue_by_category(current.items, current.orders)


def category_mix_by_channel(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.category_mix_by_channel(current.items, current.orders)


def channel_payment_country_cube(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.channel_payment_country_cube(current.orders, current.customers)


def aov_by_segment(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.aov_by_segment(current.orders, current.customers)


def age_band_revenue(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.age_band_revenue(current.orders, current.customers)


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.orders_with_customers(written(spark, current.orders, "orders"), current.customers)


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.customer_lifetime_summary(load_current(spark, root).orders)


def cancellation_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cancellation_rate_by_channel(load_current(spark, root).orders)


def orders_per_customer_distribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_per_customer_distribution(load_current(spark, root).orders)


def first_order_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.first_order_cohorts(load_current(spark, root).orders)


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_products_by_revenue(load_current(spark, root).items)


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.order_size_distribution(current.orders, current.items)


def order_totals_from_lines(spark: SparkSession, root: str) -> DataFrame:
    return metrics.order_totals_from_lines(load_current(spark, root).items)


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    current = load_current(spark, root)
    return metrics.order_total_mismatch(current.orders, current.items)


def basket_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return metrics.basket_product_pairs(load_current(spark, root).items)


def attach_catalog(spark: SparkSession, root: str) -> DataFrame:
    items = written(spark, load_current(spark, root).items, "order-items")
    return metrics.attach_catalog(items, tables.read_catalog(spark, root))


def catalog_price_drift(spark: SparkSession, root: str) -> DataFrame:
    return metrics.catalog_price_drift(load_current(spark, root).items, tables.read_catalog(spark, root))


def unknown_products(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unknown_products(load_current(spark, root).items, tables.read_catalog(spark, root))


def filtered_dashboard(
    spark: SparkSession,
    root: str,
    statuses: Sequence[str] | None = metrics.DEFAULT_STATUSES,
    start: str | None = REPEAT_RANGE_START,
    end: str | None = REPEAT_RANGE_END,
    as_of: str = CHOSEN_AOV_DAY,
) -> DataFrame:
    """All eight dashboard metrics for chosen order statuses and creation dates, in one long table.

    The chosen orders and lines feed several metrics each, so they are written once.
    """
    current = load_current(spark, root)
    choice = {"statuses": statuses, "start": start, "end": end}
    orders = metrics.chosen_orders(current.orders, **choice).select(
        "order_id", "customer_id", "created_at", "channel", "payment_method", "total_amount"
    )
    orders = written(spark, orders, "chosen-orders")
    items = current.items.select("order_id", "category", "line_total", "unit_price", "quantity")
    if any(value is not None for value in choice.values()):
        items = items.join(orders.select("order_id"), "order_id", "left_semi")
    return metrics.dashboard_table(orders, current.customers, written(spark, items, "chosen-lines"), as_of)

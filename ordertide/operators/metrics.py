"""Dashboard and business metrics over the current tables.

Every function takes current-table DataFrames (orders, customers, order lines, catalog,
countries) and returns a small aggregate. Money is summed as decimal cents and returned
as double. Metrics that need a customer attribute pre-aggregate orders per customer_id
before joining customers, so the join is one row per customer on each side: a customer
with a tenth of all orders costs one row, not a tenth of the join.

The eight dashboard metrics accept `statuses`, `start` and `end` (see `OrderChoice`), each
optional, and then count only the chosen orders and their lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from typing import TypedDict, Unpack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import AMOUNT, CENTS, cents, cents_sum, exact_product, half_up_cents
from ordertide.operators.joins import join_dimension

CANCELLED = "cancelled"
DEFAULT_STATUSES = ("placed", "paid")


def _utc_hour(ts: str = "created_at") -> Column:
    return F.date_trunc("hour", F.col(ts))


def _utc_date(ts: str = "created_at") -> Column:
    return F.to_date(F.col(ts))


def _mean_amount(amount: str = "total_amount") -> Column:
    """Mean of the non-null amounts, exact in decimal, as double; null if there are none."""
    return F.try_divide(F.sum(F.col(amount).try_cast(AMOUNT)), F.count(amount)).cast("double")


class OrderChoice(TypedDict, total=False):
    """Orders whose current status is one of `statuses` (exact text), created in [start, end)."""

    statuses: Sequence[str] | None
    start: datetime | str | None
    end: datetime | str | None


def chosen_orders(
    orders: DataFrame,
    statuses: Sequence[str] | None = None,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """The orders an `OrderChoice` names; what is None doesn't restrict them."""
    if statuses is not None:
        orders = orders.where(F.col("status").isin(list(statuses)))
    if start is not None:
        orders = orders.where(F.col("created_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        orders = orders.where(F.col("created_at") < F.lit(end).cast("timestamp"))
    return orders


def chosen_lines(items: DataFrame, orders: DataFrame | None, **choice: Unpack[OrderChoice]) -> DataFrame:
    """The lines of the chosen orders; all lines, and no join, where nothing is chosen."""
    if all(value is None for value in choice.values()):
        return items
    if orders is None:
        raise ValueError("choosing lines by their orders needs the orders table")
    return items.join(chosen_orders(orders, **choice).select("order_id"), "order_id", "left_semi")


def _count_cancelled() -> Column:
    return F.count_if(F.col("status") == F.lit(CANCELLED))


# Orders -------------------------------------------------------------------------------


def orders_per_hour(orders: DataFrame, **choice: Unpack[OrderChoice]) -> DataFrame:
    """Orders per UTC clock hour of creation; null times and empty hours have no row."""
    return (
        chosen_orders(orders, **choice).where(F.col("created_at").isNotNull())
        .groupBy(_utc_hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def orders_per_hour_of_day(orders: DataFrame) -> DataFrame:
    """Orders by UTC hour of day 0–23, folded over all dates."""
    return (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(F.hour("created_at").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def orders_by(orders: DataFrame, column: str) -> DataFrame:
    """Order count per value of one order column, null as its own value."""
    return orders.groupBy(column).agg(F.count(F.lit(1)).alias("order_count"))


def orders_by_payment_method(orders: DataFrame, **choice: Unpack[OrderChoice]) -> DataFrame:
    return orders_by(chosen_orders(orders, **choice), "payment_method")


def orders_by_channel(orders: DataFrame, **choice: Unpack[OrderChoice]) -> DataFrame:
    """By the order's own channel, not the customer's device."""
    return orders_by(chosen_orders(orders, **choice), "channel")


def orders_by_status(orders: DataFrame) -> DataFrame:
    return orders_by(orders, "status")


def average_order_value_day(orders: DataFrame, as_of: date | str, **choice: Unpack[OrderChoice]) -> DataFrame:
    """One row for one UTC day: order_count, revenue, aov (null when no order has a total)."""
    day = F.lit(as_of).cast("date")
    return (
        chosen_orders(orders, **choice).where(_utc_date() == day)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            cents_sum(F.col("total_amount")).alias("revenue"),
            _mean_amount().alias("aov"),
        )
        .select(day.alias("order_date"), "order_count", "revenue", "aov")
    )


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Per UTC day with orders: order_count, revenue, aov and cancelled_count."""
    return (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(_utc_date().alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            cents_sum(F.col("total_amount")).alias("revenue"),
            _mean_amount().alias("aov"),
            _count_cancelled().alias("cancelled_count"),
        )
    )


def cancellation_rate_by_channel(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("order_count"), _count_cancelled().alias("cancelled_count"))
        .withColumn("rate", F.try_divide(F.col("cancelled_count"), F.col("order_count")).cast("double"))
    )


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))


def _repeat_share(per_customer: DataFrame) -> DataFrame:
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("returning_customers"),
    ).withColumn("rate", F.try_divide(F.col("returning_customers"), F.col("customers")).cast("double"))


def returning_customer_rate(orders: DataFrame, **choice: Unpack[OrderChoice]) -> DataFrame:
    """Customers with two or more current orders ÷ customers with any; one row."""
    return _repeat_share(_orders_per_customer(chosen_orders(orders, **choice)))


def returning_customer_rate_segment(customers: DataFrame) -> DataFrame:
    """Share of current customers whose segment label is exactly 'returning'."""
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("segment") == F.lit("returning")).alias("returning_customers"),
    ).withColumn("rate", F.try_divide(F.col("returning_customers"), F.col("customers")).cast("double"))


def orders_per_customer_distribution(orders: DataFrame) -> DataFrame:
    """How many customers have exactly n current orders, per n."""
    return (
        _orders_per_customer(orders)
        .groupBy(F.col("n").alias("orders"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_lifetime_summary(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            cents_sum(F.col("total_amount")).alias("revenue"),
            _count_cancelled().alias("cancelled_count"),
        )
    )


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Customers active per (first-order month, order month); months as their first day.

    Orders are reduced to distinct (customer, month) pairs first, so the per-customer
    window only sees one row per month a customer was active.
    """
    months = (
        orders.where(F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc(_utc_date(), "month").alias("order_month"))
        .distinct()
    )
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    return (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("cohort_month", "order_month", "customers")
    )


# Orders with customer attributes --------------------------------------------------------


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each current order with its customer's current attributes (null when none).

    Row-level join on customer_id; customers with very many orders are joined by
    broadcast (see `joins.join_dimension`).
    """
    attrs = customers.select("customer_id", "country", "segment", "device", "age")
    return join_dimension(orders, attrs, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "created_at",
        "status",
        "channel",
        "payment_method",
        "total_amount",
        "country",
        "segment",
        "device",
        "age",
    )


def _per_customer_then_attribute(
    orders: DataFrame, customers: DataFrame, order_keys: list[str], attribute: Column, name: str
) -> DataFrame:
    """Pre-aggregate orders per (customer_id, order_keys), attach one customer attribute."""
    per_customer = orders.groupBy("customer_id", *order_keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(cents(F.col("total_amount"))).alias("revenue_cents"),
        F.sum(F.col("total_amount").try_cast(AMOUNT)).alias("amount_sum"),
        F.count("total_amount").alias("amount_count"),
    )
    attrs = customers.select("customer_id", attribute.alias(name))
    return per_customer.join(attrs, "customer_id", "left")


def _rollup_money(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("order_count").alias("order_count"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0).cast(CENTS)).cast("double").alias("revenue"),
        F.try_divide(F.sum("amount_sum"), F.sum("amount_count")).cast("double").alias("aov"),
    )


def with_iso_code(by_country: DataFrame, countries: DataFrame) -> DataFrame:
    codes = countries.select(F.col("code").alias("country"), "iso_code")
    return by_country.join(codes, "country", "left")


def _orders_per_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    joined = _per_customer_then_attribute(orders, customers, [], F.col("country"), "country")
    return _rollup_money(joined, ["country"]).select("country", "order_count")


def orders_by_country(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, **choice: Unpack[OrderChoice]
) -> DataFrame:
    """Orders by the customer's current country as stored, with its ISO code."""
    counts = _orders_per_country(chosen_orders(orders, **choice), customers)
    return with_iso_code(counts, countries).select("country", "iso_code", "order_count")


def revenue_by_country(orders: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    joined = _per_customer_then_attribute(orders, customers, [], F.col("country"), "country")
    sums = _rollup_money(joined, ["country"])
    return with_iso_code(sums, countries).select("country", "iso_code", "order_count", "revenue")


def aov_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    joined = _per_customer_then_attribute(orders, customers, [], F.col("segment"), "segment")
    return _rollup_money(joined, ["segment"]).select("segment", "order_count", "revenue", "aov")


def age_band_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    decade = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")
    joined = _per_customer_then_attribute(orders, customers, [], decade, "age_decade")
    return _rollup_money(joined, ["age_decade"]).select("age_decade", "order_count", "revenue")


def channel_payment_country_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order counts for every subset of (channel, payment_method, country).

    level is a bit mask of the rolled-up attributes: 1 channel, 2 payment_method,
    4 country; the level-7 row counts all current orders.
    """
    joined = _per_customer_then_attribute(
        orders, customers, ["channel", "payment_method"], F.col("country"), "country"
    )
    level = (
        F.grouping("channel").cast("int")
        + F.grouping("payment_method").cast("int") * F.lit(2)
        + F.grouping("country").cast("int") * F.lit(4)
    )
    return joined.cube("channel", "payment_method", "country").agg(
        level.alias("level"), F.sum("order_count").alias("order_count")
    ).select("channel", "payment_method", "country", "level", "order_count")


# Order lines ----------------------------------------------------------------------------


def revenue_by(items: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of stored line totals, each rounded to cents, per key values."""
    return items.groupBy(*keys).agg(cents_sum(F.col("line_total")).alias("revenue"))


def revenue_by_category(
    items: DataFrame, orders: DataFrame | None = None, **choice: Unpack[OrderChoice]
) -> DataFrame:
    return revenue_by(chosen_lines(items, orders, **choice), ["category"])


def _lines_with_order(items: DataFrame, orders: DataFrame, order_columns: list[str]) -> DataFrame:
    return items.join(orders.select("order_id", *order_columns), "order_id", "inner")


def revenue_by_category_per_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    lines = _lines_with_order(items, orders, ["created_at"]).where(F.col("created_at").isNotNull())
    return revenue_by(lines.withColumn("order_date", _utc_date()), ["order_date", "category"])


def hourly_revenue_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    lines = _lines_with_order(items, orders, ["created_at"]).where(F.col("created_at").isNotNull())
    return revenue_by(lines.withColumn("hour", _utc_hour()), ["hour", "category"])


def category_mix_by_channel(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per (channel, category) and its share of the channel's revenue."""
    per_pair = revenue_by(_lines_with_order(items, orders, ["channel"]), ["channel", "category"])
    channel_total = F.sum(F.col("revenue").cast(CENTS)).over(Window.partitionBy("channel"))
    return per_pair.withColumn(
        "share", F.try_divide(F.col("revenue").cast(CENTS), channel_total).cast("double")
    ).select("channel", "category", "revenue", "share")


def price_vs_quantity(items: DataFrame, orders: DataFrame | None = None, **choice: Unpack[OrderChoice]) -> DataFrame:
    """Scatter points: lines per distinct (unit_price, quantity), prices as stored."""
    lines = chosen_lines(items, orders, **choice)
    return lines.groupBy("unit_price", "quantity").agg(F.count(F.lit(1)).alias("line_count"))


def dashboard_table(orders: DataFrame, customers: DataFrame, items: DataFrame, as_of: date | str) -> DataFrame:
    """All eight dashboard metrics in one long table: metric, its group columns, value.

    Group columns that a metric doesn't have are null. `label` is the category, method, channel
    or country. The two metrics without groups always have one row, with a null value if undefined.
    """
    groups = {"label": "string", "hour": "timestamp", "unit_price": "double", "quantity": "int"}

    def rows(metric: str, result: DataFrame, value: str, **given: str) -> DataFrame:
        columns = [(F.col(given[g]) if g in given else F.lit(None)).cast(t).alias(g) for g, t in groups.items()]
        return result.select(F.lit(metric).alias("metric"), *columns, F.col(value).cast("double").alias("value"))

    parts = [
        rows("orders_per_hour", orders_per_hour(orders), "order_count", hour="hour"),
        rows("revenue_by_category", revenue_by_category(items), "revenue", label="category"),
        rows("average_order_value_day", average_order_value_day(orders, as_of), "aov"),
        rows("returning_customer_rate", returning_customer_rate(orders), "rate"),
        rows("orders_by_payment_method", orders_by_payment_method(orders), "order_count", label="payment_method"),
        rows("orders_by_channel", orders_by_channel(orders), "order_count", label="channel"),
        rows("orders_by_country", _orders_per_country(orders, customers), "order_count", label="country"),
        rows("price_vs_quantity", price_vs_quantity(items), "line_count", unit_price="unit_price", quantity="quantity"),
    ]
    return reduce(DataFrame.unionByName, parts)


def top_products_by_revenue(items: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest line revenue; ties to the smaller product_id."""
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        cents_sum(F.col("line_total")).alias("revenue"), F.count(F.lit(1)).alias("line_count")
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.alias("rank"), "product_id", "revenue", "line_count")


def order_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many current orders have each number of current lines (0 included)."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    sized = orders.select("order_id").join(per_order, "order_id", "left").select(
        F.coalesce(F.col("line_count"), F.lit(0).cast("bigint")).alias("line_count")
    )
    return sized.groupBy("line_count").agg(F.count(F.lit(1)).alias("order_count"))


def order_totals_from_lines(items: DataFrame) -> DataFrame:
    """Per order with lines: line_count and the exact price × quantity sum, rounded once."""
    exact = exact_product(F.col("unit_price"), F.col("quantity"))
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(half_up_cents(F.sum(exact)), F.lit(0).cast(CENTS)).cast("double").alias("lines_total"),
    )


def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose total, rounded to cents, differs from the sum of their stored lines."""
    per_order = items.groupBy("order_id").agg(F.sum(cents(F.col("line_total"))).alias("lines_cents"))
    stored = F.coalesce(F.col("lines_cents"), F.lit(0).cast(CENTS))
    total = cents(F.col("total_amount"))
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
    return joined.where(total.isNull() | (total != stored)).select(
        "order_id",
        "total_amount",
        stored.cast("double").alias("stored_lines_total"),
        (total - stored).cast("double").alias("difference"),
    )


def basket_product_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs held together by at least `min_orders` current orders.

    Support is anti-monotone, so products in fewer than `min_orders` orders are dropped
    before any pair is formed. Each order's pairs are then generated inside its own row
    from its sorted product array and counted with a partially aggregated groupBy; no
    self-join shuffles the lines twice.
    """
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = (
        lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("product_id")
    )
    baskets = (
        lines.join(frequent, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("products"))
        .where(F.size("products") >= 2)
    )
    products = F.col("products")
    pairs = F.flatten(
        F.transform(
            products,
            lambda a, i: F.transform(
                F.slice(products, i + 2, F.size(products)),
                lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
            ),
        )
    )
    return (
        baskets.select(F.explode(pairs).alias("pair"))
        .groupBy(F.col("pair.product_a").alias("product_a"), F.col("pair.product_b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )


# Catalog --------------------------------------------------------------------------------


def attach_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every current line with the catalog's name, category and list price (null if none).

    Best-selling products are joined by broadcast (see `joins.join_dimension`).
    """
    cat = catalog.select(
        "product_id",
        F.col("product_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        F.col("unit_price").alias("catalog_price"),
        F.lit(True).alias("_matched"),
    )
    return join_dimension(items, cat, "product_id", "left").select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        "catalog_name",
        "catalog_category",
        "catalog_price",
        F.coalesce(F.col("_matched"), F.lit(False)).alias("in_catalog"),
    )


def catalog_price_drift(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product with lines: how many lines carry a price other than the list price.

    Lines are first reduced to counts per (product, price in cents), so a popular product
    reaches the catalog join as a handful of rows.
    """
    per_price = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id", cents(F.col("unit_price")).alias("price_cents"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("unit_price").alias("lo"),
            F.max("unit_price").alias("hi"),
        )
    )
    cat = catalog.select("product_id", F.col("unit_price").alias("catalog_price"))
    drifted = F.col("price_cents").isNull() | (F.col("price_cents").cast("double") != F.col("catalog_price"))
    return (
        per_price.join(cat, "product_id", "inner")
        .groupBy("product_id", "catalog_price")
        .agg(
            F.sum("n").alias("line_count"),
            F.sum(F.when(drifted, F.col("n")).otherwise(F.lit(0))).alias("drifted_lines"),
            F.min("lo").alias("min_unit_price"),
            F.max("hi").alias("max_unit_price"),
        )
        .select("product_id", "catalog_price", "line_count", "drifted_lines", "min_unit_price", "max_unit_price")
    )


def unknown_products(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products on current lines with no catalog row: line_count and order_count."""
    per_product = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("product_id")
        .agg(F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("order_count"))
    )
    return per_product.join(catalog.select("product_id"), "product_id", "left_anti")

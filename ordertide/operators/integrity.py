"""Checks of the current tables against what the order producer guarantees.

Each table is read once. Every row gets the list of rules it breaks; a rule breaks where its
condition is false or null, unless the rule says that null passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import cents, exact_product, half_up_cents
from ordertide.operators.joins import join_dimension

CUSTOMER_ID = r"^C-[0-9]{5,}\z"
ORDER_ID = r"^ORD-[0-9]{8}-[0-9]{6,}\z"
CURRENCIES = ["EUR"]
STATUSES = ["placed", "paid", "cancelled"]
CHANNELS = ["web", "mobile", "partner"]
PAYMENT_METHODS = ["card", "paypal", "cod"]

CUSTOMER_RULES = ["customer_id_format"]
ORDER_RULES = [
    "order_id_format", "order_id_day", "currency", "status", "channel", "payment_method",
    "order_without_customer", "order_without_lines",
]
LINE_RULES = ["line_total", "line_without_order"]


def _broken(rules: dict[str, Column]) -> Column:
    """The names of the rules whose condition doesn't hold."""
    names = [F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in rules.items()]
    return F.array_compact(F.array(*names)).alias("broken")


def check_customers(customers: DataFrame) -> DataFrame:
    """customer_id and the rules it breaks, one row per customer."""
    return customers.select("customer_id", _broken({"customer_id_format": F.col("customer_id").rlike(CUSTOMER_ID)}))


def check_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """order_id and the rules it breaks, one row per order. `orders` is read three times."""
    known_customers = customers.select("customer_id", F.lit(True).alias("_customer"))
    with_lines = items.select("order_id").distinct().withColumn("_lines", F.lit(True))
    joined = join_dimension(orders, known_customers, "customer_id").join(with_lines, "order_id", "left")
    well_formed = F.col("order_id").rlike(ORDER_ID)
    same_day = F.substring("order_id", 5, 8) == F.date_format("created_at", "yyyyMMdd")
    return joined.select(
        "order_id",
        _broken({
            "order_id_format": well_formed,
            # Ids of another form and orders without a creation time have no day to compare.
            "order_id_day": ~well_formed | F.col("created_at").isNull() | same_day,
            "currency": F.col("currency").isin(CURRENCIES),
            "status": F.col("status").isin(STATUSES),
            "channel": F.col("channel").isin(CHANNELS),
            "payment_method": F.col("payment_method").isin(PAYMENT_METHODS),
            "order_without_customer": F.col("_customer"),
            "order_without_lines": F.col("_lines"),
        }),
    )


def check_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """order_id, product_id and the rules the line breaks, one row per order line."""
    known = orders.select("order_id", F.lit(True).alias("_order"))
    expected = half_up_cents(exact_product(F.col("unit_price"), F.col("quantity")))
    return items.join(known, "order_id", "left").select(
        "order_id",
        "product_id",
        _broken({"line_total": cents(F.col("line_total")) == expected, "line_without_order": F.col("_order")}),
    )


def failures(checked: DataFrame) -> DataFrame:
    """The key of every failing row with each rule it breaks."""
    keys = [c for c in checked.columns if c != "broken"]
    return checked.select(F.explode("broken").alias("rule"), *keys)


def rule_counts(checked: DataFrame, rules: list[str]) -> DataFrame:
    """Per rule, the rows checked and the rows that failed; also for empty tables."""
    counts = [F.count_if(F.array_contains("broken", rule)).alias(rule) for rule in rules]
    totals = checked.agg(F.count(F.lit(1)).alias("_checked"), *counts)
    per_rule = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col("_checked").alias("checked"), F.col(rule).alias("failed"))
        for rule in rules
    ])
    return totals.select(F.inline(per_rule))

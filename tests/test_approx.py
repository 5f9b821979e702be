"""Approximate metrics stay within their stated bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from ordertide.plans import audit
from ordertide.plans.current import load_current, load_sources
from ordertide.operators.parse import one_per_record
from ordertide.functions import seconds_between


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * n:
            return v
    return values[-1]


def test_distinct_customers_per_day_within_five_percent(spark, medium):
    got = {r["order_date"]: r["customers_estimate"] for r in audit.approx_distinct_customers_per_day(spark, medium).collect()}
    orders = load_current(spark, medium).orders.where(F.col("created_at").isNotNull())
    exact = orders.groupBy(F.to_date("created_at").alias("d")).agg(F.count_distinct("customer_id").alias("n")).collect()
    assert set(got) == {r["d"] for r in exact}
    for r in exact:
        assert abs(got[r["d"]] - r["n"]) <= 0.05 * r["n"]


def test_top_products_bounds(spark, medium):
    items = load_current(spark, medium).items.where(F.col("product_id").isNotNull())
    exact = {r["product_id"]: r["n"] for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r["product_id"]: r["line_count_estimate"] for r in audit.approx_top_products(spark, medium).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {p for p, c in exact.items() if c < 0.005 * n} & set(got)
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.1 * exact[p]


def test_order_value_quantiles_within_five_percent(spark, medium):
    got = {r["channel"]: r for r in audit.approx_order_value_quantiles(spark, medium).collect()}
    orders = load_current(spark, medium).orders.where(F.col("total_amount").isNotNull())
    by_channel = {}
    for r in orders.select("channel", "total_amount").collect():
        by_channel.setdefault(r["channel"], []).append(r["total_amount"])
    assert set(got) == set(by_channel)
    for channel, values in by_channel.items():
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = _exact_quantile(values, q)
            assert abs(got[channel][name] - exact) <= 0.05 * abs(exact)


def test_latency_quantiles_within_five_percent(spark, medium):
    got = {r["channel"]: r for r in audit.approx_order_latency_quantiles(spark, medium).collect()}
    events = one_per_record(load_sources(spark, medium).accepted).where(F.col("created_at").isNotNull())
    rows = events.select("channel", seconds_between(F.col("kafka_ts"), F.col("created_at")).alias("d")).collect()
    by_channel = {}
    for r in rows:
        by_channel.setdefault(r["channel"], []).append(r["d"])
    for channel, values in by_channel.items():
        for name, q in (("p50_seconds", 0.5), ("p95_seconds", 0.95), ("p99_seconds", 0.99)):
            exact = _exact_quantile(values, q)
            assert got[channel][name] == pytest.approx(exact, rel=0.05)

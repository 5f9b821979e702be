"""Relations that must hold between jobs over the same tables."""


from pyspark.sql import functions as F

from ordertide.operators import audit, metrics
from ordertide.plans.current import current_tables, load_sources
from tests.oracle import normalised


def test_as_of_after_the_last_arrival_is_the_full_merge(spark, small):
    sources = load_sources(spark, small)
    assert normalised(current_tables(sources, as_of="2100-01-01 00:00:00").orders.collect()) == normalised(
        current_tables(sources).orders.collect()
    )


def test_daily_summary_agrees_with_the_aov_tile(spark, medium):
    orders = current_tables(load_sources(spark, medium)).orders
    day = metrics.daily_order_summary(orders).where(F.col("order_date") == F.lit("2026-04-15").cast("date")).first()
    tile = metrics.average_order_value_day(orders, "2026-04-15").first()
    assert (day["order_count"], day["revenue"], day["aov"]) == (tile["order_count"], tile["revenue"], tile["aov"])


def test_hour_of_day_counts_sum_to_hourly_counts(spark, small):
    orders = current_tables(load_sources(spark, small)).orders
    by_hour = metrics.orders_per_hour(orders).agg(F.sum("order_count")).first()[0]
    by_hour_of_day = metrics.orders_per_hour_of_day(orders)
    assert by_hour_of_day.agg(F.sum("order_count")).first()[0] == by_hour
    assert {r["hour_of_day"] for r in by_hour_of_day.collect()} <= set(range(24))


def test_current_history_versions_are_the_current_customers(spark, small):
    sources = load_sources(spark, small)
    history = audit.customer_attribute_history(sources.customers, sources.accepted)
    attrs = ["customer_id", "full_name", "email", "country", "device", "segment", "age"]
    current = history.where("is_current").select(*attrs)
    assert normalised(current.collect()) == normalised(current_tables(sources).customers.select(*attrs).collect())
    assert history.where(~F.col("is_current") & F.col("valid_to").isNull()).count() == 0


def test_rejects_and_accepted_partition_the_records(spark, small):
    sources = load_sources(spark, small)
    summary = {r["reason"]: r["record_count"] for r in audit.reject_summary(sources.classified).collect()}
    records = sources.messages.select("kafka_partition", "kafka_offset").distinct().count()
    assert sum(summary.values()) == records


def test_stale_lines_are_what_replace_removes(spark, small):
    sources = load_sources(spark, small)
    keep = current_tables(sources)
    replace = current_tables(sources, stale_lines="replace")
    stale = audit.stale_order_lines(keep.items, keep.orders)
    assert keep.items.count() - replace.items.count() == stale.count()

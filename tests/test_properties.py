"""Laws of the upserts and the assembly: batch boundaries, replays and round trips."""

import pytest
from pyspark.sql import functions as F

from ordertide.operators import merge, metrics
from ordertide.operators.parse import accepted_events, classify_messages
from ordertide.plans.current import current_tables, load_sources
from ordertide.plans.publish import order_messages_from_tables
from ordertide.sources import tables
from tests.oracle import normalised


def _rows(df):
    return normalised(df.collect())


@pytest.fixture(scope="module")
def sources(spark, small):
    return load_sources(spark, small)


@pytest.mark.parametrize("cuts", [(0.5,), (0.2, 0.6, 0.9), (0.33, 0.34)])
def test_any_batch_split_gives_the_same_tables(spark, sources, cuts):
    events = sources.accepted
    quantiles = events.approxQuantile("kafka_offset", list(cuts), 0.0)
    bounds = [None, *quantiles, None]
    customers, orders, items = sources.customers, sources.orders, sources.items
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        chunk = events
        if lo is not None:
            chunk = chunk.where(F.col("kafka_offset") > lo)
        if hi is not None:
            chunk = chunk.where(F.col("kafka_offset") <= hi)
        customers = merge.upsert_customers(customers, chunk)
        orders = merge.upsert_orders(orders, chunk)
        items = merge.upsert_items(items, chunk)
    whole = current_tables(sources)
    assert _rows(orders) == _rows(whole.orders)
    assert _rows(customers) == _rows(whole.customers)
    assert _rows(items) == _rows(whole.items)


def test_replaying_every_event_changes_nothing(sources):
    once = merge.upsert_orders(sources.orders, sources.accepted)
    twice = merge.upsert_orders(once, sources.accepted)
    assert _rows(once) == _rows(twice)
    items_once = merge.upsert_items(sources.items, sources.accepted)
    assert _rows(items_once) == _rows(merge.upsert_items(items_once, sources.accepted))


def test_every_record_is_rejected_or_accepted_never_both(sources):
    classified = sources.classified.select("kafka_partition", "kafka_offset", "reason").distinct()
    per_record = classified.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    assert per_record.where(F.col("n") > 1).count() == 0


def test_breakdowns_sum_to_the_order_count(spark, small, sources):
    current = current_tables(sources)
    n = current.orders.count()
    countries = tables.read_countries(spark, small)
    for df in (
        metrics.orders_by_payment_method(current.orders),
        metrics.orders_by_channel(current.orders),
        metrics.orders_by_country(current.orders, current.customers, countries),
    ):
        assert df.agg(F.sum("order_count")).first()[0] == n
    cube = metrics.channel_payment_country_cube(current.orders, current.customers)
    assert cube.where(F.col("level") == 7).first()["order_count"] == n


def test_published_messages_parse_back_to_the_tables(spark, small):
    messages = order_messages_from_tables(spark, small)
    records = messages.select(
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("kafka_ts"),
        "value",
    )
    events = accepted_events(classify_messages(records))
    shop_orders = tables.read_orders(spark, small)
    assert events.count() == shop_orders.count()
    header = ["order_id", "created_at", "currency", "status", "channel", "payment_method"]
    assert _rows(events.select(*header)) == _rows(shop_orders.select(*header))
    shop_customers = tables.read_customers(spark, small).select(
        "customer_id", "full_name", "email", "country", "device", "segment", "age"
    )
    parsed_customers = events.select("customer.*").distinct()
    assert _rows(parsed_customers) == _rows(shop_customers.join(shop_orders.select("customer_id").distinct(), "customer_id", "left_semi"))
    lines = events.select("order_id", F.posexplode("items").alias("pos", "item")).select(
        "order_id", "item.product_id", "item.quantity", "item.unit_price", "item.line_total"
    )
    shop_items = tables.read_items(spark, small)
    expected = shop_items.select(
        "order_id", "product_id", "quantity", "unit_price",
        F.round(F.col("unit_price").cast("decimal(38,10)") * F.col("quantity"), 2).cast("double").alias("line_total"),
    )
    assert _rows(lines) == _rows(expected)

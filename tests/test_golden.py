"""Golden edge cases: expected tables and metrics for the ten hand-made messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators import metrics
from ordertide.operators.parse import classify_messages, rejected_records
from ordertide.plans.current import OrderSources, current_tables
from ordertide.schemas import MESSAGE_SCHEMA
from ordertide.sources.tables import CUSTOMER_TYPES, ITEM_TYPES, ORDER_TYPES
from tests.golden import message_rows, order_id


def _ddl(types):
    return ", ".join(f"{c} {t}" for c, t in types.items())


def _sources(spark, batches=None):
    messages = spark.createDataFrame(message_rows(batches), MESSAGE_SCHEMA)
    return OrderSources(
        messages,
        spark.createDataFrame([], _ddl(CUSTOMER_TYPES)),
        spark.createDataFrame([], _ddl(ORDER_TYPES)),
        spark.createDataFrame([], _ddl(ITEM_TYPES)),
    )


@pytest.fixture(scope="module")
def tables(spark):
    return current_tables(_sources(spark))


@pytest.fixture(scope="module")
def countries(spark):
    codes = [("PL", "PL", "Poland"), ("DE", "DE", "Germany"), ("UK", "GB", "United Kingdom"),
             ("ES", "ES", "Spain"), ("FR", "FR", "France"), ("US", "US", "United States")]
    return spark.createDataFrame(codes, "code string, iso_code string, country_name string")


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_rejects(spark):
    rejects = rejected_records(classify_messages(_sources(spark).messages))
    assert _as_dict(rejects, "kafka_offset", "reason") == {3: "no_items", 6: "malformed", 7: "null_key"}


def test_customers_follow_latest_event(tables):
    got = {r["customer_id"]: (r["country"], r["segment"]) for r in tables.customers.collect()}
    assert got == {"C-00001": ("US", "loyal"), "C-00002": ("DE", "returning"), "C-00004": ("FR", "premium")}


def test_orders(tables):
    got = {r["order_id"]: r for r in tables.orders.collect()}
    assert set(got) == {order_id(n) for n in (1, 2, 3, 5, 7)}
    assert got[order_id(1)]["customer_id"] == "C-00004"
    assert got[order_id(1)]["total_amount"] == pytest.approx(459.75)
    assert got[order_id(2)]["total_amount"] == pytest.approx(108.40)
    assert got[order_id(5)]["created_at"] == dt.datetime(2025, 1, 1, 22, 30)
    assert got[order_id(7)]["created_at"] is None


def test_order_items_keep_stale_and_last_repeat(tables):
    rows = {(r["order_id"], r["product_id"]): r["quantity"] for r in tables.items.collect()}
    assert len(rows) == 7
    assert rows[(order_id(1), "P-005")] == 2
    assert rows[(order_id(2), "P-003")] == 3


def test_orders_per_hour(tables):
    got = _as_dict(metrics.orders_per_hour(tables.orders), "hour", "order_count")
    assert got == {dt.datetime(2025, 1, 1, h): 1 for h in (10, 11, 12, 22)}


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, {"Stationery": 10.80, "Games": 108.40, "Outdoor": 524.00}),
        ({"duplicate_lines": "sum"}, {"Stationery": 10.80, "Games": 135.50, "Outdoor": 524.00}),
        ({"stale_lines": "replace"}, {"Stationery": 3.60, "Games": 108.40, "Outdoor": 524.00}),
    ],
)
def test_revenue_by_category_options(spark, options, expected):
    items = current_tables(_sources(spark), **options).items
    assert _as_dict(metrics.revenue_by_category(items), "category", "revenue") == pytest.approx(expected)


def test_revenue_by_category_statuses(tables):
    got = _as_dict(metrics.revenue_by_category(tables.items, tables.orders, statuses=["placed", "paid"]), "category", "revenue")
    assert got["Outdoor"] == pytest.approx(459.75)


def test_average_order_value(tables):
    row = metrics.average_order_value_day(tables.orders, "2025-01-01").first()
    assert (row["order_count"], row["revenue"]) == (4, pytest.approx(636.00))
    assert row["aov"] == pytest.approx(159.00)


def test_average_order_value_on_an_empty_day(tables):
    row = metrics.average_order_value_day(tables.orders, "2030-01-01").first()
    assert (row["order_count"], row["revenue"], row["aov"]) == (0, 0.0, None)


def test_returning_customers(tables):
    rate = metrics.returning_customer_rate(tables.orders).first()
    assert (rate["customers"], rate["returning_customers"]) == (3, 2)
    seg = metrics.returning_customer_rate_segment(tables.customers).first()
    assert (seg["customers"], seg["returning_customers"]) == (3, 1)


def test_breakdowns(tables):
    assert _as_dict(metrics.orders_by_payment_method(tables.orders), "payment_method", "order_count") == {
        "card": 2, "cod": 2, "paypal": 1}
    assert _as_dict(metrics.orders_by_channel(tables.orders), "channel", "order_count") == {
        "mobile": 2, "partner": 1, "web": 2}


def test_orders_by_country_follows_current_country(spark, tables, countries):
    got = metrics.orders_by_country(tables.orders, tables.customers, countries)
    assert _as_dict(got, "country", "order_count") == {"DE": 2, "FR": 1, "US": 2}
    first = current_tables(_sources(spark, batches={0}))
    early = metrics.orders_by_country(first.orders, first.customers, countries).collect()
    assert {(r["country"], r["iso_code"], r["order_count"]) for r in early} == {("DE", "DE", 1), ("UK", "GB", 2)}


def test_price_vs_quantity(tables):
    points = metrics.price_vs_quantity(tables.items)
    assert points.count() == 7
    assert points.agg(F.max("line_count")).first()[0] == 1


def test_objects_with_surrounding_whitespace_are_objects(spark):
    # Made-up texts: one object framed by JSON whitespace, one truncated, one with a tail.
    good = b'\n {"order_id": "ORD-1", "customer": {"customer_id": "C-1"}, "items": [{"product_id": "P-1"}]}\r\n\t'
    texts = [good, good[:-12], good.strip() + b" x"]
    rows = [(0, i, dt.datetime(2026, 3, 1), t) for i, t in enumerate(texts)]
    got = classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).select("kafka_offset", "reason").collect()
    assert {r["kafka_offset"]: r["reason"] for r in got} == {0: None, 1: "malformed", 2: "malformed"}

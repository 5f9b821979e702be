"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans."""

import pytest

from ordertide.plans import audit, dashboard, ingest

JOBS = [
    ingest.parse_order_messages, ingest.order_rejects, ingest.flatten_order_lines,
    ingest.merge_order_items_summed_lines, ingest.orders_as_of, dashboard.orders_by_country,
    dashboard.revenue_by_category_statuses, dashboard.channel_payment_country_cube, dashboard.basket_product_pairs,
    dashboard.catalog_price_drift, audit.customer_attribute_history, audit.redelivery_report,
]


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_and_no_cartesian_product(spark, small, job, capsys):
    text = plan_text(job(spark, small), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_order_metrics_read_no_order_lines(spark, small, capsys):
    text = plan_text(dashboard.orders_per_hour(spark, small), capsys)
    assert "shop_order_items" not in text
    assert "shop_orders" in text


def test_as_of_filter_reaches_the_message_scan(spark, small, capsys):
    text = plan_text(ingest.orders_as_of(spark, small), capsys)
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "kafka_ts" in line]
    assert scan, "kafka_ts filter not pushed to the scan"


def test_metric_scans_read_only_needed_columns(spark, small, capsys):
    text = plan_text(dashboard.revenue_by_category(spark, small), capsys)
    items_schema = [line for line in text.splitlines() if "ReadSchema" in line and "line_total" in line]
    assert items_schema and all("product_name" not in line for line in items_schema)


def test_latest_by_key_limits_each_key_before_the_shuffle(spark, small, capsys):
    text = plan_text(dashboard.orders_by_channel(spark, small), capsys)
    assert "WindowGroupLimit" in text
    assert "row_number(), 1, Partial" in text


def test_each_message_is_parsed_once(spark, small, capsys):
    # Orders and lines each scan the messages once; each scan parses each message once.
    text = plan_text(dashboard.revenue_by_category_statuses(spark, small), capsys)
    scans = text.count("order_messages.parquet]")
    assert scans == 2
    assert text.count("from_json(") == scans

"""Every job with DuckDB SQL returns exactly the rows DuckDB computes from the same
tables, on the smallest scale of the standard tables."""

import pytest

from ordertide.plans import audit, audit_sql, dashboard, dashboard_sql, ingest, ingest_sql
from tests.oracle import assert_same_rows

PAIRS = {
    "parse_order_messages": (ingest.parse_order_messages, ingest_sql.PARSED_ORDER_MESSAGES_SQL),
    "order_rejects": (ingest.order_rejects, ingest_sql.ORDER_REJECTS_SQL),
    "flatten_order_lines": (ingest.flatten_order_lines, ingest_sql.FLAT_ORDER_LINES_SQL),
    "merge_orders_snapshot": (ingest.merge_orders_snapshot, ingest_sql.CURRENT_ORDERS_SQL),
    "merge_customers_snapshot": (ingest.merge_customers_snapshot, ingest_sql.CURRENT_CUSTOMERS_SQL),
    "merge_order_items_snapshot": (ingest.merge_order_items_snapshot, ingest_sql.CURRENT_ORDER_ITEMS_SQL),
    "merge_order_items_replace_stale": (
        ingest.merge_order_items_replace_stale,
        ingest_sql.ORDER_ITEMS_REPLACING_STALE_SQL,
    ),
    "merge_order_items_summed_lines": (ingest.merge_order_items_summed_lines, ingest_sql.ORDER_ITEMS_SUMMING_LINES_SQL),
    "orders_as_of": (ingest.orders_as_of, ingest_sql.ORDERS_AS_OF_SQL),
    "customers_as_of": (ingest.customers_as_of, ingest_sql.CUSTOMERS_AS_OF_SQL),
    "rebuild_order_tables": (ingest.rebuild_order_tables, ingest_sql.REBUILT_ORDERS_SQL),
    "reject_summary": (audit.reject_summary, audit_sql.REJECT_SUMMARY_SQL),
    "offset_coverage": (audit.offset_coverage, audit_sql.OFFSET_COVERAGE_SQL),
    "schema_drift_fields": (audit.schema_drift_fields, audit_sql.SCHEMA_DRIFT_FIELDS_SQL),
    "late_arrival_report": (audit.late_arrival_report, audit_sql.LATE_ARRIVAL_REPORT_SQL),
    "redelivery_report": (audit.redelivery_report, audit_sql.REDELIVERY_REPORT_SQL),
    "customer_attribute_history": (audit.customer_attribute_history, audit_sql.CUSTOMER_ATTRIBUTE_HISTORY_SQL),
    "order_status_transitions": (audit.order_status_transitions, audit_sql.ORDER_STATUS_TRANSITIONS_SQL),
    "customer_country_moves": (audit.customer_country_moves, audit_sql.CUSTOMER_COUNTRY_MOVES_SQL),
    "reused_order_ids": (audit.reused_order_ids, audit_sql.REUSED_ORDER_IDS_SQL),
    "stale_order_lines": (audit.stale_order_lines, audit_sql.STALE_ORDER_LINES_SQL),
    "repeated_product_lines": (audit.repeated_product_lines, audit_sql.REPEATED_PRODUCT_LINES_SQL),
}
for name in [
    "customer_segment_changes", "order_lifecycle", "daily_revenue_restatement", "order_change_feed", "order_table_audit",
]:
    PAIRS[name] = (getattr(audit, name), getattr(audit_sql, name.upper() + "_SQL"))
for name in [
    "orders_per_hour", "orders_per_hour_of_day", "revenue_by_category", "revenue_by_category_statuses",
    "revenue_by_category_summed_lines", "revenue_by_category_replace_stale", "average_order_value_day",
    "returning_customer_rate", "returning_customer_rate_segment", "returning_customer_rate_range",
    "orders_by_payment_method", "orders_by_channel", "orders_by_status", "orders_by_country", "revenue_by_country",
    "price_vs_quantity", "daily_order_summary", "revenue_by_category_per_day", "hourly_revenue_by_category",
    "category_mix_by_channel", "channel_payment_country_cube", "aov_by_segment", "age_band_revenue",
    "orders_with_customers", "customer_lifetime_summary", "cancellation_rate_by_channel",
    "orders_per_customer_distribution", "first_order_cohorts", "top_products_by_revenue", "order_size_distribution",
    "order_totals_from_lines", "order_total_mismatch", "basket_product_pairs", "attach_catalog",
    "catalog_price_drift", "unknown_products", "filtered_dashboard",
]:
    PAIRS[name] = (getattr(dashboard, name), getattr(dashboard_sql, name.upper() + "_SQL"))

# Jobs also checked on the small copy with nulls, repeated rows and repeated keys.
ODD = [
    "order_rejects", "parse_order_messages", "merge_orders_snapshot", "merge_customers_snapshot",
    "merge_order_items_snapshot", "merge_order_items_summed_lines", "customer_attribute_history",
    "revenue_by_category", "orders_by_country", "channel_payment_country_cube", "order_total_mismatch",
    "basket_product_pairs", "redelivery_report", "customer_segment_changes", "order_lifecycle",
    "daily_revenue_restatement", "order_change_feed", "order_table_audit", "filtered_dashboard",
]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb_sql(spark, small, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, small), sql, small)


@pytest.mark.parametrize("name", ODD)
def test_matches_duckdb_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, odd), sql, odd)

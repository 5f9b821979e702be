"""Expected-result SQL (DuckDB dialect) for the exact audit jobs.

Version histories use plain per-key window functions here; the Spark jobs compute the
same neighbours with bucketed windows.
"""

from ordertide.plans.ingest_sql import BASE_CTE, PARSED_RECORDS_CTE

_RECORDS = "WITH " + PARSED_RECORDS_CTE

REJECT_SUMMARY_SQL = _RECORDS + (
    "SELECT coalesce(reason, 'accepted') AS reason, count(*) AS record_count FROM classified GROUP BY 1"
)
OFFSET_COVERAGE_SQL = (
    "SELECT kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset, "
    "max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing, min(kafka_ts) AS first_kafka_ts, "
    "max(kafka_ts) AS last_kafka_ts FROM (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts FROM order_messages) "
    "GROUP BY 1"
)
SCHEMA_DRIFT_FIELDS_SQL = _RECORDS + (
    "SELECT field, count(DISTINCT (kafka_partition, kafka_offset)) AS record_count FROM ("
    "SELECT kafka_partition, kafka_offset, unnest(json_keys(j)) AS field FROM classified WHERE is_object) "
    "WHERE field NOT IN ('order_id', 'created_at', 'currency', 'status', 'channel', 'payment_method', "
    "'total_amount', 'customer', 'items') GROUP BY 1"
)
LATE_ARRIVAL_REPORT_SQL = _RECORDS + (
    "SELECT kafka_partition, kafka_offset, order_id, created_at, kafka_ts, "
    "(epoch_us(kafka_ts) - epoch_us(created_at)) / 1000000.0 AS delay_seconds FROM accepted "
    "WHERE created_at IS NOT NULL AND epoch_us(kafka_ts) - epoch_us(created_at) > CAST(3600000000 AS BIGINT)"
)
REDELIVERY_REPORT_SQL = _RECORDS + (
    "SELECT value, any_value(order_id) AS order_id, count(*) AS copies, min(kafka_ts) AS first_kafka_ts, "
    "max(kafka_ts) AS last_kafka_ts FROM parsed WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"
)
_CUSTOMER_CANDIDATES = (
    "SELECT DISTINCT * FROM (SELECT customer_id, full_name, email, country, device, segment, age, src_ts, "
    "src_partition, src_offset FROM shop_customers UNION ALL SELECT customer_id, full_name, email, country, "
    "device, segment, age, kafka_ts, kafka_partition, kafka_offset FROM accepted)"
)
_ORDER_CANDIDATES = (
    "SELECT DISTINCT * FROM (SELECT order_id, customer_id, created_at, status, src_ts, src_partition, src_offset "
    "FROM shop_orders UNION ALL SELECT order_id, customer_id, created_at, status, kafka_ts, kafka_partition, "
    "kafka_offset FROM accepted)"
)
_POS = "src_ts, src_partition, src_offset"
CUSTOMER_ATTRIBUTE_HISTORY_SQL = _RECORDS + (
    f", cands AS ({_CUSTOMER_CANDIDATES}), "
    "flagged AS (SELECT *, lag(struct_pack(full_name, email, country, device, segment, age)) OVER "
    f"(PARTITION BY customer_id ORDER BY {_POS}) AS prev FROM cands), "
    "versions AS (SELECT * FROM flagged WHERE prev IS NULL OR prev IS DISTINCT FROM "
    "struct_pack(full_name, email, country, device, segment, age)) "
    f"SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY {_POS}) AS INTEGER) AS version, "
    "full_name, email, country, device, segment, age, src_ts AS valid_from, "
    f"lead(src_ts) OVER (PARTITION BY customer_id ORDER BY {_POS}) AS valid_to, "
    f"lead(src_ts) OVER (PARTITION BY customer_id ORDER BY {_POS}) IS NULL AS is_current FROM versions"
)
ORDER_STATUS_TRANSITIONS_SQL = _RECORDS + (
    f", cands AS ({_ORDER_CANDIDATES}), "
    f"pairs AS (SELECT status, lag(status) OVER (PARTITION BY order_id ORDER BY {_POS}) AS from_status, "
    f"row_number() OVER (PARTITION BY order_id ORDER BY {_POS}) AS rn FROM cands) "
    "SELECT from_status, status AS to_status, count(*) AS transition_count FROM pairs "
    "WHERE rn > 1 AND from_status IS DISTINCT FROM status GROUP BY 1, 2"
)
CUSTOMER_COUNTRY_MOVES_SQL = BASE_CTE + (
    f", cands AS ({_CUSTOMER_CANDIDATES}) "
    "SELECT k.customer_id, k.countries, k.candidates, c.country AS current_country FROM ("
    "SELECT customer_id, count(DISTINCT country) AS countries, count(*) AS candidates FROM cands GROUP BY 1) k "
    "LEFT JOIN current_customers c ON k.customer_id = c.customer_id WHERE k.countries >= 2"
)
REUSED_ORDER_IDS_SQL = _RECORDS + (
    f", cands AS ({_ORDER_CANDIDATES}) "
    "SELECT order_id, count(*) AS versions, count(DISTINCT created_at) AS created_at_values, "
    "count(DISTINCT customer_id) AS customer_ids FROM cands GROUP BY 1 "
    "HAVING count(DISTINCT created_at) >= 2 OR count(DISTINCT customer_id) >= 2"
)

STREAM_WITHOUT_REDELIVERIES_SQL = (
    "SELECT kafka_partition, kafka_offset, kafka_ts, value FROM ("
    "SELECT *, lag(kafka_ts) OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS prev "
    "FROM (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM order_messages)) "
    "WHERE value IS NULL OR prev IS NULL OR epoch_us(kafka_ts) - epoch_us(prev) > CAST(3600000000 AS BIGINT)"
)

REJECT_RATE_BY_ARRIVAL_DAY_SQL = _RECORDS + (
    "SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date, count(*) AS records, "
    "count(reason) AS rejected, count(reason) / count(*) AS reject_rate FROM classified GROUP BY 1"
)

STALE_ORDER_LINES_SQL = BASE_CTE + (
    "SELECT i.order_id, i.product_id, i.category, i.line_total, i.src_ts AS line_src_ts, o.src_ts AS order_src_ts "
    "FROM current_items i JOIN current_orders o ON i.order_id = o.order_id "
    "WHERE NOT (i.src_ts = o.src_ts AND i.src_partition = o.src_partition AND i.src_offset = o.src_offset)"
)
REPEATED_PRODUCT_LINES_SQL = _RECORDS + (
    "SELECT product_id, count(DISTINCT (kafka_partition, kafka_offset)) AS events, count(*) AS overwritten_lines "
    "FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset, product_id "
    "ORDER BY item_pos DESC) AS rn FROM event_lines WHERE product_id IS NOT NULL) WHERE rn > 1 GROUP BY 1"
)

_ORDER_VERSIONS = (
    "SELECT DISTINCT * FROM (SELECT order_id, created_at, status, total_amount, src_ts, src_partition, src_offset "
    "FROM shop_orders UNION ALL SELECT order_id, created_at, status, total_amount, kafka_ts, kafka_partition, "
    "kafka_offset FROM accepted)"
)
CUSTOMER_SEGMENT_CHANGES_SQL = (
    f"SELECT customer_id, count(*) FILTER (WHERE version > 1 AND segment IS DISTINCT FROM earlier) AS segment_changes "
    "FROM (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY version) AS earlier "
    f"FROM ({CUSTOMER_ATTRIBUTE_HISTORY_SQL})) GROUP BY 1"
)
ORDER_LIFECYCLE_SQL = BASE_CTE + (
    f", versions AS ({_ORDER_VERSIONS}), firsts AS (SELECT order_id, min(src_ts) AS first_seen_at, "
    "min(src_ts) FILTER (WHERE status = 'placed') AS placed_at, min(src_ts) FILTER (WHERE status = 'paid') AS paid_at, "
    "min(src_ts) FILTER (WHERE status = 'cancelled') AS cancelled_at FROM versions GROUP BY 1) "
    "SELECT o.order_id, o.status, first_seen_at, placed_at, paid_at, cancelled_at, "
    "(epoch_us(paid_at) - epoch_us(placed_at)) / 1000000.0 AS seconds_to_payment "
    "FROM current_orders o JOIN firsts f ON o.order_id = f.order_id"
)
# The state of each order at the close of each of its creation days, found day by day.
DAILY_REVENUE_RESTATEMENT_SQL = BASE_CTE + (
    f", versions AS (SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS d FROM ({_ORDER_VERSIONS})), "
    "days AS (SELECT DISTINCT order_id, d AS day FROM versions WHERE d IS NOT NULL), "
    "at_close AS (SELECT y.day, v.*, row_number() OVER (PARTITION BY y.order_id, y.day "
    "ORDER BY src_ts DESC, src_partition DESC, src_offset DESC) AS rn FROM days y JOIN versions v "
    "ON v.order_id = y.order_id AND timezone('UTC', v.src_ts) < CAST(y.day + 1 AS TIMESTAMP)), "
    "states AS (SELECT day, status, CAST(total_amount AS DECIMAL(20,2)) AS amount, 1 AS closed FROM at_close "
    "WHERE rn = 1 AND d = day UNION ALL SELECT CAST(timezone('UTC', created_at) AS DATE), status, "
    "CAST(total_amount AS DECIMAL(20,2)), 0 FROM current_orders WHERE created_at IS NOT NULL), "
    "sums AS (SELECT day, count(*) FILTER (WHERE closed = 1) AS co, coalesce(sum(amount) FILTER (WHERE closed = 1), 0) "
    "AS cr, count(*) FILTER (WHERE closed = 1 AND status = 'cancelled') AS cc, count(*) FILTER (WHERE closed = 0) AS no, "
    "coalesce(sum(amount) FILTER (WHERE closed = 0), 0) AS nr, "
    "count(*) FILTER (WHERE closed = 0 AND status = 'cancelled') AS nc FROM states GROUP BY 1) "
    "SELECT day AS order_date, co AS closed_orders, CAST(cr AS DOUBLE) AS closed_revenue, cc AS closed_cancelled, "
    "no AS current_orders, CAST(nr AS DOUBLE) AS current_revenue, nc AS current_cancelled, "
    "CAST(nr - cr AS DOUBLE) AS restatement FROM sums"
)
_FEED_COLUMNS = ["customer_id", "created_at", "currency", "status", "channel", "payment_method", "total_amount"]
_DIFFERING = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _FEED_COLUMNS)
ORDER_CHANGE_FEED_SQL = BASE_CTE + (
    f", compared AS (SELECT n.*, b.order_id IS NULL AS is_new, list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS d "
    "FROM current_orders n LEFT JOIN shop_orders b ON n.order_id = b.order_id) "
    "SELECT order_id, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change, "
    f"CASE WHEN NOT is_new THEN d END AS changed_columns, {', '.join(_FEED_COLUMNS)} "
    "FROM compared WHERE is_new OR len(d) > 0"
)
_RULES = {
    "customer_id_format": ("current_customers", "regexp_full_match(customer_id, 'C-[0-9]{5,}')"),
    "order_id_format": ("current_orders", "regexp_full_match(order_id, 'ORD-[0-9]{8}-[0-9]{6,}')"),
    "order_id_day": (
        "current_orders",
        "NOT regexp_full_match(order_id, 'ORD-[0-9]{8}-[0-9]{6,}') OR created_at IS NULL "
        "OR order_id[5:12] = strftime(timezone('UTC', created_at), '%Y%m%d')",
    ),
    "currency": ("current_orders", "currency = 'EUR'"),
    "status": ("current_orders", "status IN ('placed', 'paid', 'cancelled')"),
    "channel": ("current_orders", "channel IN ('web', 'mobile', 'partner')"),
    "payment_method": ("current_orders", "payment_method IN ('card', 'paypal', 'cod')"),
    "order_without_customer": ("current_orders", "customer_id IN (SELECT customer_id FROM current_customers)"),
    "order_without_lines": ("current_orders", "order_id IN (SELECT order_id FROM current_items)"),
    "line_total": (
        "current_items",
        "CAST(line_total AS DECIMAL(20,2)) = round(CAST(unit_price AS DECIMAL(27,10)) * CAST(quantity AS DECIMAL(10,0)), 2)",
    ),
    "line_without_order": ("current_items", "order_id IN (SELECT order_id FROM current_orders)"),
}
ORDER_TABLE_AUDIT_SQL = BASE_CTE + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS checked, count(*) FILTER (WHERE ({holds}) IS NOT TRUE) AS failed FROM {table}"
    for rule, (table, holds) in _RULES.items()
)
UNPAID_ORDER_ALERTS_SQL = _RECORDS + (
    ", marked AS (SELECT *, lag(status) OVER w AS earlier, row_number() OVER w AS n FROM accepted "
    "WINDOW w AS (PARTITION BY order_id ORDER BY kafka_ts, kafka_partition, kafka_offset)), "
    "turns AS (SELECT *, lead(kafka_ts) OVER (PARTITION BY order_id ORDER BY kafka_ts, kafka_partition, kafka_offset) "
    "AS until FROM marked WHERE n = 1 OR status IS DISTINCT FROM earlier) "
    "SELECT order_id, kafka_ts AS placed_since, customer_id, total_amount FROM turns WHERE status = 'placed' AND "
    "epoch_us(coalesce(until, (SELECT max(kafka_ts) FROM order_messages))) - epoch_us(kafka_ts) > 86400000000"
)

"""Expected-result SQL (DuckDB dialect) for the dashboard and business metric jobs.

Each statement builds the current tables with the shared ingest CTEs and aggregates them
in the plainest way: joins before grouping, decimal cents for money, UTC for hours/days.
"""

from ordertide.plans.ingest_sql import BASE_CTE, ORDER_ITEMS_SUMMING_LINES_SQL

# Hours and days of an instant, in UTC.
_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', created_at)))"
_DAY = "CAST(timezone('UTC', created_at) AS DATE)"
_CENTS_SUM = "CAST(coalesce(sum(CAST({c} AS DECIMAL(20,2))), 0) AS DOUBLE)"
_MEAN = "CAST(sum(CAST(total_amount AS DECIMAL(38,10))) / count(total_amount) AS DOUBLE)"


def _with_base(tail: str) -> str:
    return BASE_CTE + tail


ORDERS_PER_HOUR_SQL = _with_base(
    f"SELECT {_HOUR} AS hour, count(*) AS order_count FROM current_orders "
    "WHERE created_at IS NOT NULL GROUP BY 1"
)
ORDERS_PER_HOUR_OF_DAY_SQL = _with_base(
    "SELECT CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour_of_day, count(*) AS order_count "
    "FROM current_orders WHERE created_at IS NOT NULL GROUP BY 1"
)
REVENUE_BY_CATEGORY_SQL = _with_base(
    f"SELECT category, {_CENTS_SUM.format(c='line_total')} AS revenue FROM current_items GROUP BY 1"
)
REVENUE_BY_CATEGORY_STATUSES_SQL = _with_base(
    f"SELECT category, {_CENTS_SUM.format(c='line_total')} AS revenue FROM current_items "
    "WHERE order_id IN (SELECT order_id FROM current_orders WHERE status IN ('placed', 'paid')) GROUP BY 1"
)
REVENUE_BY_CATEGORY_SUMMED_LINES_SQL = (
    f"SELECT category, {_CENTS_SUM.format(c='line_total')} AS revenue FROM ("
    + ORDER_ITEMS_SUMMING_LINES_SQL
    + ") GROUP BY 1"
)
REVENUE_BY_CATEGORY_REPLACE_STALE_SQL = _with_base(
    f"SELECT i.category, {_CENTS_SUM.format(c='i.line_total')} AS revenue FROM current_items i "
    "JOIN current_orders o ON i.order_id = o.order_id AND i.src_ts = o.src_ts "
    "AND i.src_partition = o.src_partition AND i.src_offset = o.src_offset GROUP BY 1"
)
AVERAGE_ORDER_VALUE_DAY_SQL = _with_base(
    f"SELECT DATE '2026-04-15' AS order_date, count(*) AS order_count, "
    f"{_CENTS_SUM.format(c='total_amount')} AS revenue, {_MEAN} AS aov "
    f"FROM current_orders WHERE {_DAY} = DATE '2026-04-15'"
)
_REPEAT = (
    "SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS returning_customers, "
    "CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2)) / count(*) END AS rate "
    "FROM (SELECT customer_id, count(*) AS n FROM current_orders WHERE customer_id IS NOT NULL {w} GROUP BY 1)"
)
RETURNING_CUSTOMER_RATE_SQL = _with_base(_REPEAT.format(w=""))
RETURNING_CUSTOMER_RATE_RANGE_SQL = _with_base(
    _REPEAT.format(
        w="AND created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
    )
)
RETURNING_CUSTOMER_RATE_SEGMENT_SQL = _with_base(
    "SELECT count(*) AS customers, count(*) FILTER (WHERE segment = 'returning') AS returning_customers, "
    "CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE segment = 'returning')) / count(*) END AS rate "
    "FROM current_customers"
)
ORDERS_BY_PAYMENT_METHOD_SQL = _with_base(
    "SELECT payment_method, count(*) AS order_count FROM current_orders GROUP BY 1"
)
ORDERS_BY_CHANNEL_SQL = _with_base("SELECT channel, count(*) AS order_count FROM current_orders GROUP BY 1")
ORDERS_BY_STATUS_SQL = _with_base("SELECT status, count(*) AS order_count FROM current_orders GROUP BY 1")
_ORDERS_WITH_CUSTOMERS = (
    "current_orders o LEFT JOIN current_customers c ON o.customer_id = c.customer_id"
)
ORDERS_BY_COUNTRY_SQL = _with_base(
    f"SELECT c.country, k.iso_code, count(*) AS order_count FROM {_ORDERS_WITH_CUSTOMERS} "
    "LEFT JOIN countries k ON k.code = c.country GROUP BY 1, 2"
)
REVENUE_BY_COUNTRY_SQL = _with_base(
    f"SELECT c.country, k.iso_code, count(*) AS order_count, {_CENTS_SUM.format(c='o.total_amount')} AS revenue "
    f"FROM {_ORDERS_WITH_CUSTOMERS} LEFT JOIN countries k ON k.code = c.country GROUP BY 1, 2"
)
PRICE_VS_QUANTITY_SQL = _with_base(
    "SELECT unit_price, quantity, count(*) AS line_count FROM current_items GROUP BY 1, 2"
)
DAILY_ORDER_SUMMARY_SQL = _with_base(
    f"SELECT {_DAY} AS order_date, count(*) AS order_count, {_CENTS_SUM.format(c='total_amount')} AS revenue, "
    f"{_MEAN} AS aov, count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count "
    "FROM current_orders WHERE created_at IS NOT NULL GROUP BY 1"
)
_LINES_WITH_ORDERS = "current_items i JOIN current_orders o ON i.order_id = o.order_id"
REVENUE_BY_CATEGORY_PER_DAY_SQL = _with_base(
    f"SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS order_date, i.category, "
    f"{_CENTS_SUM.format(c='i.line_total')} AS revenue FROM {_LINES_WITH_ORDERS} "
    "WHERE o.created_at IS NOT NULL GROUP BY 1, 2"
)
HOURLY_REVENUE_BY_CATEGORY_SQL = _with_base(
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', o.created_at))) AS hour, i.category, "
    f"{_CENTS_SUM.format(c='i.line_total')} AS revenue FROM {_LINES_WITH_ORDERS} "
    "WHERE o.created_at IS NOT NULL GROUP BY 1, 2"
)
CATEGORY_MIX_BY_CHANNEL_SQL = _with_base(
    "SELECT channel, category, CAST(revenue AS DOUBLE) AS revenue, "
    "CAST(CASE WHEN sum(revenue) OVER (PARTITION BY channel) <> 0 "
    "THEN revenue / sum(revenue) OVER (PARTITION BY channel) END AS DOUBLE) AS share FROM ("
    "SELECT o.channel, i.category, coalesce(sum(CAST(i.line_total AS DECIMAL(20,2))), 0) AS revenue "
    f"FROM {_LINES_WITH_ORDERS} GROUP BY 1, 2)"
)
CHANNEL_PAYMENT_COUNTRY_CUBE_SQL = _with_base(
    "SELECT o.channel, o.payment_method, c.country, "
    "CAST(grouping(o.channel) + 2 * grouping(o.payment_method) + 4 * grouping(c.country) AS INTEGER) AS level, "
    f"count(*) AS order_count FROM {_ORDERS_WITH_CUSTOMERS} GROUP BY CUBE (o.channel, o.payment_method, c.country)"
)
AOV_BY_SEGMENT_SQL = _with_base(
    f"SELECT c.segment, count(*) AS order_count, {_CENTS_SUM.format(c='o.total_amount')} AS revenue, "
    "CAST(sum(CAST(o.total_amount AS DECIMAL(38,10))) / count(o.total_amount) AS DOUBLE) AS aov "
    f"FROM {_ORDERS_WITH_CUSTOMERS} GROUP BY 1"
)
AGE_BAND_REVENUE_SQL = _with_base(
    "SELECT CAST(floor(c.age / 10) * 10 AS INTEGER) AS age_decade, count(*) AS order_count, "
    f"{_CENTS_SUM.format(c='o.total_amount')} AS revenue FROM {_ORDERS_WITH_CUSTOMERS} GROUP BY 1"
)
ORDERS_WITH_CUSTOMERS_SQL = _with_base(
    "SELECT o.order_id, o.customer_id, o.created_at, o.status, o.channel, o.payment_method, o.total_amount, "
    f"c.country, c.segment, c.device, c.age FROM {_ORDERS_WITH_CUSTOMERS}"
)
CUSTOMER_LIFETIME_SUMMARY_SQL = _with_base(
    "SELECT customer_id, count(*) AS order_count, min(created_at) AS first_order_at, "
    f"max(created_at) AS last_order_at, {_CENTS_SUM.format(c='total_amount')} AS revenue, "
    "count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count "
    "FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1"
)
CANCELLATION_RATE_BY_CHANNEL_SQL = _with_base(
    "SELECT channel, count(*) AS order_count, count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count, "
    "(count(*) FILTER (WHERE status = 'cancelled')) / count(*) AS rate FROM current_orders GROUP BY 1"
)
ORDERS_PER_CUSTOMER_DISTRIBUTION_SQL = _with_base(
    "SELECT n AS orders, count(*) AS customers FROM ("
    "SELECT customer_id, count(*) AS n FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1) GROUP BY 1"
)
FIRST_ORDER_COHORTS_SQL = _with_base(
    "SELECT f.cohort_month, m.order_month, count(DISTINCT m.customer_id) AS customers FROM "
    "(SELECT customer_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS order_month "
    " FROM current_orders WHERE created_at IS NOT NULL AND customer_id IS NOT NULL) m JOIN "
    "(SELECT customer_id, CAST(date_trunc('month', min(timezone('UTC', created_at))) AS DATE) AS cohort_month "
    " FROM current_orders WHERE created_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1) f "
    "ON m.customer_id = f.customer_id GROUP BY 1, 2"
)
TOP_PRODUCTS_BY_REVENUE_SQL = _with_base(
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue, "
    f"line_count FROM (SELECT product_id, {_CENTS_SUM.format(c='line_total')} AS revenue, count(*) AS line_count "
    "FROM current_items WHERE product_id IS NOT NULL GROUP BY 1) ORDER BY revenue DESC, product_id LIMIT 10"
)
ORDER_SIZE_DISTRIBUTION_SQL = _with_base(
    "SELECT line_count, count(*) AS order_count FROM ("
    "SELECT o.order_id, count(i.order_id) AS line_count FROM current_orders o "
    "LEFT JOIN current_items i ON o.order_id = i.order_id GROUP BY 1) GROUP BY 1"
)
ORDER_TOTALS_FROM_LINES_SQL = _with_base(
    "SELECT order_id, count(*) AS line_count, CAST(coalesce(round(sum(CAST(unit_price AS DECIMAL(38,10)) * "
    "CAST(quantity AS DECIMAL(38,10))), 2), 0) AS DOUBLE) AS lines_total FROM current_items GROUP BY 1"
)
ORDER_TOTAL_MISMATCH_SQL = _with_base(
    "SELECT order_id, total_amount, CAST(stored AS DOUBLE) AS stored_lines_total, "
    "CAST(CAST(total_amount AS DECIMAL(20,2)) - stored AS DOUBLE) AS difference FROM ("
    "SELECT o.order_id, o.total_amount, coalesce(sum(CAST(i.line_total AS DECIMAL(20,2))), 0) AS stored "
    "FROM current_orders o LEFT JOIN current_items i ON o.order_id = i.order_id GROUP BY 1, 2) "
    "WHERE total_amount IS NULL OR CAST(total_amount AS DECIMAL(20,2)) <> stored"
)
BASKET_PRODUCT_PAIRS_SQL = _with_base(
    "SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS order_count "
    "FROM current_items a JOIN current_items b ON a.order_id = b.order_id AND a.product_id < b.product_id "
    "GROUP BY 1, 2 HAVING count(DISTINCT a.order_id) >= 2"
)
ATTACH_CATALOG_SQL = _with_base(
    "SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total, k.product_name AS catalog_name, "
    "k.category AS catalog_category, k.unit_price AS catalog_price, k.product_id IS NOT NULL AS in_catalog "
    "FROM current_items i LEFT JOIN catalog k ON i.product_id = k.product_id"
)
CATALOG_PRICE_DRIFT_SQL = _with_base(
    "SELECT i.product_id, k.unit_price AS catalog_price, count(*) AS line_count, "
    "count(*) FILTER (WHERE i.unit_price IS NULL OR CAST(CAST(i.unit_price AS DECIMAL(20,2)) AS DOUBLE) <> k.unit_price) "
    "AS drifted_lines, min(i.unit_price) AS min_unit_price, max(i.unit_price) AS max_unit_price "
    "FROM current_items i JOIN catalog k ON i.product_id = k.product_id GROUP BY 1, 2"
)
UNKNOWN_PRODUCTS_SQL = _with_base(
    "SELECT product_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count FROM current_items "
    "WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog) GROUP BY 1"
)
ORDER_COUNTS_BY_CHANNEL_PAYMENT_SQL = _with_base(
    "SELECT channel, payment_method, count(*) AS order_count FROM current_orders GROUP BY 1, 2"
)

_CHOSEN = (
    ", o AS (SELECT * FROM current_orders WHERE status IN ('placed', 'paid') AND created_at >= "
    "TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'), "
    "i AS (SELECT * FROM current_items WHERE order_id IN (SELECT order_id FROM o)) "
)
_NO_GROUP = "CAST(NULL AS VARCHAR) AS label, CAST(NULL AS TIMESTAMPTZ) AS hour, CAST(NULL AS DOUBLE) AS unit_price, " \
    "CAST(NULL AS INTEGER) AS quantity"


def _labelled(metric: str, label: str, value: str, source: str) -> str:
    return (
        f"SELECT '{metric}' AS metric, {label} AS label, NULL AS hour, NULL AS unit_price, NULL AS quantity, "
        f"CAST({value} AS DOUBLE) AS value FROM {source} GROUP BY {label}"
    )


FILTERED_DASHBOARD_SQL = _with_base(_CHOSEN + " UNION ALL ".join([
    f"SELECT 'average_order_value_day' AS metric, {_NO_GROUP}, {_MEAN} AS value FROM o WHERE {_DAY} = DATE '2026-03-15'",
    f"SELECT 'returning_customer_rate', {_NO_GROUP}, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2)) / count(*) END "
    "FROM (SELECT count(*) AS n FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id)",
    f"SELECT 'orders_per_hour', NULL, {_HOUR}, NULL, NULL, CAST(count(*) AS DOUBLE) FROM o GROUP BY {_HOUR}",
    _labelled("revenue_by_category", "category", _CENTS_SUM.format(c="line_total"), "i"),
    _labelled("orders_by_payment_method", "payment_method", "count(*)", "o"),
    _labelled("orders_by_channel", "channel", "count(*)", "o"),
    _labelled("orders_by_country", "country", "count(*)",
              "(SELECT c.country FROM o LEFT JOIN current_customers c ON o.customer_id = c.customer_id)"),
    "SELECT 'price_vs_quantity', NULL, NULL, unit_price, quantity, CAST(count(*) AS DOUBLE) FROM i GROUP BY unit_price, quantity",
]))

"""Expected-result SQL (DuckDB dialect) for the customer jobs, used to test them."""

from ordertide.plans.ingest_sql import BASE_CTE

REVENUE_BY_COUNTRY_AT_ORDER_SQL = BASE_CTE + """,
order_versions AS (
    SELECT order_id, row(src_ts, src_partition, src_offset) AS pos FROM shop_orders
    UNION ALL SELECT order_id, row(kafka_ts, kafka_partition, kafka_offset) FROM accepted
),
customer_records AS (
    SELECT customer_id, {'country': country} AS known, row(src_ts, src_partition, src_offset) AS pos FROM shop_customers
    UNION ALL SELECT customer_id, {'country': country}, row(kafka_ts, kafka_partition, kafka_offset) FROM accepted
),
placed AS (
    SELECT o.order_id, any_value(o.total_amount) AS total_amount,
        coalesce(arg_max(r.known, r.pos) FILTER (r.pos <= v.pos), arg_min(r.known, r.pos)) AS known
    FROM current_orders o
    JOIN (SELECT order_id, min(pos) AS pos FROM order_versions GROUP BY 1) v USING (order_id)
    LEFT JOIN customer_records r ON r.customer_id = o.customer_id
    GROUP BY o.order_id
)
SELECT known.country AS country, count(*) AS order_count,
    CAST(coalesce(sum(CAST(total_amount AS DECIMAL(20, 2))), 0) AS DOUBLE) AS revenue
FROM placed GROUP BY 1"""

BUYING_SESSIONS_SQL = BASE_CTE + """,
followed AS (
    SELECT *, lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS before
    FROM current_orders WHERE created_at IS NOT NULL AND customer_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR epoch_us(created_at) - epoch_us(before) > CAST(86400000000 AS BIGINT))
        OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS session
    FROM followed
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS order_count,
    CAST(coalesce(sum(CAST(total_amount AS DECIMAL(20, 2))), 0) AS DOUBLE) AS revenue
FROM numbered GROUP BY customer_id, session"""


# What becomes of each message, with its old value.
EXPIRED_DATA_ACTIONS_SQL = BASE_CTE + """,
gone AS (
    SELECT customer_id FROM (
        SELECT customer_id, src_ts AS ts FROM shop_customers
        UNION ALL SELECT customer_id, kafka_ts FROM classified WHERE has_customer
    ) WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(ts) < TIMESTAMPTZ '2026-04-15 00:00:00+00'
)
SELECT kafka_partition, kafka_offset, kafka_ts, value,
    CASE WHEN reason = 'malformed' AND kafka_ts < TIMESTAMPTZ '2026-04-15 00:00:00+00' THEN 'removed'
         WHEN has_customer AND customer_id IN (FROM gone) THEN 'redacted' ELSE 'kept' END AS action
FROM classified"""

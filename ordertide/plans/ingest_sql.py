"""Expected-result SQL (DuckDB dialect) for the ingest jobs, used to test them.

The SQL restates the parsing rules independently of Spark: a record is an event when its
text is one valid JSON object; a field whose JSON type does not fit its column is null;
created_at must be ISO-8601 with an offset. Tables are read as views named after them.
Hours and days are taken in UTC explicitly, whatever the DuckDB session zone.
"""

# Distinct records, their text, and every parsed field (null when not an object).
PARSED_RECORDS_CTE = r"""
records AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM order_messages
),
texts AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM records
),
objects AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_object
    FROM texts
),
parsed AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value, is_object, j,
        json_extract_string(j, '$.order_id') AS order_id,
        CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'),
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ) END AS created_at,
        json_extract_string(j, '$.currency') AS currency,
        json_extract_string(j, '$.status') AS status,
        json_extract_string(j, '$.channel') AS channel,
        json_extract_string(j, '$.payment_method') AS payment_method,
        CASE WHEN json_type(j, '$.total_amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END AS total_amount,
        json_type(j, '$.customer') = 'OBJECT' AS has_customer,
        json_extract_string(j, '$.customer.customer_id') AS customer_id,
        json_extract_string(j, '$.customer.full_name') AS full_name,
        json_extract_string(j, '$.customer.email') AS email,
        json_extract_string(j, '$.customer.country') AS country,
        json_extract_string(j, '$.customer.device') AS device,
        json_extract_string(j, '$.customer.segment') AS segment,
        CASE WHEN json_type(j, '$.customer.age') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract(j, '$.customer.age') AS INTEGER) END AS age,
        CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN CAST(json_array_length(j, '$.items') AS BIGINT) END AS n_items
    FROM (SELECT *, CASE WHEN is_object THEN CAST(t AS JSON) END AS j FROM objects)
),
classified AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'malformed'
             WHEN order_id IS NULL OR customer_id IS NULL OR NOT coalesce(has_customer, false) THEN 'null_key'
             WHEN n_items IS NULL OR n_items = 0 THEN 'no_items' END AS reason
    FROM parsed
),
accepted AS (
    SELECT * FROM classified WHERE reason IS NULL
),
object_lines AS (
    SELECT order_id, kafka_ts, kafka_partition, kafka_offset, reason, item_pos,
        json_extract_string(it, '$.product_id') AS product_id,
        json_extract_string(it, '$.product_name') AS product_name,
        json_extract_string(it, '$.category') AS category,
        CASE WHEN json_type(it, '$.quantity') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract(it, '$.quantity') AS INTEGER) END AS quantity,
        CASE WHEN json_type(it, '$.unit_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(it, '$.unit_price') AS DOUBLE) END AS unit_price,
        CASE WHEN json_type(it, '$.line_total') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(it, '$.line_total') AS DOUBLE) END AS line_total
    FROM (
        SELECT *, json_extract(j, '$.items[' || item_pos || ']') AS it
        FROM (SELECT *, unnest(range(n_items)) AS item_pos FROM classified WHERE n_items > 0)
    )
),
event_lines AS (
    SELECT * EXCLUDE (reason) FROM object_lines WHERE reason IS NULL
)
"""

# Candidates and current tables: the latest position per key wins.
CURRENT_TABLES_CTE = r"""
customer_candidates AS (
    SELECT customer_id, full_name, email, country, device, segment, age, src_ts, src_partition, src_offset
    FROM shop_customers
    UNION ALL
    SELECT customer_id, full_name, email, country, device, segment, age, kafka_ts, kafka_partition, kafka_offset
    FROM accepted
),
current_customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY src_ts DESC, src_partition DESC, src_offset DESC) AS rn
        FROM customer_candidates) WHERE rn = 1
),
order_candidates AS (
    SELECT order_id, customer_id, created_at, currency, status, channel, payment_method, total_amount,
        src_ts, src_partition, src_offset
    FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, created_at, currency, status, channel, payment_method, total_amount,
        kafka_ts, kafka_partition, kafka_offset
    FROM accepted
),
current_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY src_ts DESC, src_partition DESC, src_offset DESC) AS rn
        FROM order_candidates) WHERE rn = 1
),
last_event_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset, product_id
            ORDER BY item_pos DESC) AS rn
        FROM event_lines WHERE product_id IS NOT NULL) WHERE rn = 1
),
item_candidates AS (
    SELECT order_id, product_id, item_pos, product_name, category, quantity, unit_price, line_total,
        src_ts, src_partition, src_offset
    FROM shop_order_items
    UNION ALL
    SELECT order_id, product_id, CAST(item_pos AS INTEGER), product_name, category, quantity, unit_price,
        line_total, kafka_ts, kafka_partition, kafka_offset
    FROM last_event_lines
),
current_items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id
            ORDER BY src_ts DESC, src_partition DESC, src_offset DESC) AS rn
        FROM item_candidates) WHERE rn = 1
)
"""

BASE_CTE = "WITH " + PARSED_RECORDS_CTE + "," + CURRENT_TABLES_CTE

PARSED_ORDER_MESSAGES_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE
    + r"""
SELECT kafka_partition, kafka_offset, kafka_ts, order_id, created_at, currency, status, channel,
    payment_method, total_amount,
    CASE WHEN has_customer THEN struct_pack(customer_id := customer_id, full_name := full_name,
        email := email, country := country, device := device, segment := segment, age := age) END AS customer,
    CASE WHEN n_items = 0 THEN [] WHEN n_items > 0 THEN (
        SELECT list(struct_pack(product_id := l.product_id, product_name := l.product_name,
            category := l.category, quantity := l.quantity, unit_price := l.unit_price,
            line_total := l.line_total) ORDER BY l.item_pos)
        FROM object_lines l
        WHERE l.kafka_partition = c.kafka_partition AND l.kafka_offset = c.kafka_offset) END AS items
FROM classified c WHERE is_object
"""
)

ORDER_REJECTS_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE
    + """
SELECT kafka_partition, kafka_offset, kafka_ts, value, reason FROM classified WHERE reason IS NOT NULL
"""
)

FLAT_ORDER_LINES_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE
    + """
SELECT a.kafka_partition, a.kafka_offset, a.kafka_ts, CAST(l.item_pos AS INTEGER) AS item_pos, a.order_id,
    a.created_at, a.currency, a.status, a.channel, a.payment_method, a.total_amount, a.customer_id,
    a.full_name, a.email, a.country AS customer_country, a.device, a.segment, a.age, l.product_id,
    l.product_name, l.category, l.quantity, l.unit_price, l.line_total
FROM accepted a JOIN event_lines l
    ON a.kafka_partition = l.kafka_partition AND a.kafka_offset = l.kafka_offset
"""
)

CURRENT_ORDERS_SQL = BASE_CTE + "SELECT * FROM current_orders"
CURRENT_CUSTOMERS_SQL = BASE_CTE + "SELECT * FROM current_customers"
CURRENT_ORDER_ITEMS_SQL = BASE_CTE + "SELECT * FROM current_items"

ORDER_ITEMS_REPLACING_STALE_SQL = (
    BASE_CTE
    + """
SELECT i.* FROM current_items i JOIN current_orders o
    ON i.order_id = o.order_id AND i.src_ts = o.src_ts AND i.src_partition = o.src_partition
    AND i.src_offset = o.src_offset
"""
)

ORDER_ITEMS_SUMMING_LINES_SQL = (
    "WITH "
    + PARSED_RECORDS_CTE
    + r""",
summed_event_lines AS (
    SELECT * EXCLUDE (rn, q_sum, lt_sum, n, n_q, n_lt) REPLACE (
        CASE WHEN n = n_q THEN q_sum END AS quantity,
        CASE WHEN n = n_lt THEN lt_sum END AS line_total) FROM (
        SELECT *,
            row_number() OVER w AS rn,
            CAST(sum(quantity) OVER p AS INTEGER) AS q_sum, sum(line_total) OVER p AS lt_sum,
            count(*) OVER p AS n, count(quantity) OVER p AS n_q, count(line_total) OVER p AS n_lt
        FROM event_lines WHERE product_id IS NOT NULL
        WINDOW p AS (PARTITION BY kafka_partition, kafka_offset, product_id),
               w AS (PARTITION BY kafka_partition, kafka_offset, product_id ORDER BY item_pos DESC)
    ) WHERE rn = 1
),
item_candidates AS (
    SELECT order_id, product_id, item_pos, product_name, category, quantity, unit_price, line_total,
        src_ts, src_partition, src_offset
    FROM shop_order_items
    UNION ALL
    SELECT order_id, product_id, CAST(item_pos AS INTEGER), product_name, category, quantity, unit_price,
        line_total, kafka_ts, kafka_partition, kafka_offset
    FROM summed_event_lines
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id
        ORDER BY src_ts DESC, src_partition DESC, src_offset DESC) AS rn
    FROM item_candidates) WHERE rn = 1
"""
)

# As-of audits apply only records that arrived by 2026-04-01T00:00:00Z.
ORDERS_AS_OF_SQL = CURRENT_ORDERS_SQL.replace(
    "SELECT * FROM classified WHERE reason IS NULL",
    "SELECT * FROM classified WHERE reason IS NULL AND kafka_ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'",
)
CUSTOMERS_AS_OF_SQL = CURRENT_CUSTOMERS_SQL.replace(
    "SELECT * FROM classified WHERE reason IS NULL",
    "SELECT * FROM classified WHERE reason IS NULL AND kafka_ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'",
)

# A rebuild starts from empty tables.
REBUILT_ORDERS_SQL = CURRENT_ORDERS_SQL.replace(
    "FROM shop_orders\n", "FROM shop_orders WHERE false\n"
)

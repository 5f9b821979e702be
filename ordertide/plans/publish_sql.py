"""Expected-result SQL (DuckDB dialect) for publishing jobs, used to test them."""

IMPORTED_ORDER_HISTORY_SQL = """
WITH lines AS (
    SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, p_name, p_type, p_retailprice,
        CASE WHEN l_quantity = floor(l_quantity) THEN TRY_CAST(l_quantity AS INTEGER) END AS quantity,
        CAST(p_retailprice AS DECIMAL(20, 6)) * CAST(quantity AS DECIMAL(10, 0)) AS exact
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
),
nested AS (
    SELECT l_orderkey, CAST(round(coalesce(sum(exact), 0), 2) AS DOUBLE) AS total_amount, list({
            'product_id': format('P-{:03d}', l_partkey),
            'product_name': p_name, 'category': p_type, 'quantity': quantity, 'unit_price': p_retailprice,
            'line_total': CAST(round(exact, 2) AS DOUBLE)
        } ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST, l_quantity NULLS LAST) AS items
    FROM lines GROUP BY l_orderkey
)
SELECT 'ORD-' || strftime(o_orderdate, '%Y%m%d') || '-' || format('{:06d}', o_orderkey) AS order_id,
    o_orderdate AS created_at, 'EUR' AS currency,
    CASE o_orderstatus WHEN 'O' THEN 'placed' WHEN 'F' THEN 'paid' WHEN 'P' THEN 'cancelled' END AS status,
    NULL AS channel, NULL AS payment_method, coalesce(total_amount, 0) AS total_amount,
    {'customer_id': format('C-{:05d}', o_custkey),
     'full_name': c_name, 'email': 'user' || o_custkey || '@example.com', 'country': n_name,
     'device': NULL, 'segment': NULL, 'age': NULL} AS customer,
    coalesce(items, []) AS items
FROM orders
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN nested ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"""

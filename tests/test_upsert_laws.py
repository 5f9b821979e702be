"""Generated candidates: the keyed upsert equals a brute-force 'latest position wins',
whatever the split into batches, also when one key holds most rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.operators.merge import upsert

COLUMNS = ["order_id", "status", "src_ts", "src_partition", "src_offset"]
DDL = "order_id string, status string, src_ts timestamp, src_partition int, src_offset bigint"

candidate = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]),
    st.sampled_from(["placed", "paid", "cancelled", None]),
    st.integers(min_value=0, max_value=50),
    st.integers(min_value=0, max_value=3),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(candidate, min_size=1, max_size=60), st.lists(st.integers(0, 60), max_size=3))
def test_upsert_is_latest_position_for_any_split(spark, cands, cuts):
    base = dt.datetime(2026, 3, 1)
    rows = [(k, s, base + dt.timedelta(seconds=t), p, i) for i, (k, s, t, p) in enumerate(cands)]
    expected = {}
    for r in rows:
        if r[0] not in expected or r[2:] > expected[r[0]][2:]:
            expected[r[0]] = r
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    current = spark.createDataFrame([], DDL)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        chunk = spark.createDataFrame(rows[lo:hi], DDL)
        current = upsert(current, chunk, ["order_id"], COLUMNS)
    got = {r["order_id"]: tuple(r) for r in current.collect()}
    assert got == expected

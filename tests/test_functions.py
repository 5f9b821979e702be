"""Column functions agree with plain Python formatting of the same values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.functions import customer_key, email_for, event_time, full_name, iso_timestamp, order_key
from ordertide.functions.money import cents


def test_keys_and_names_match_python_formatting(spark):
    # Made-up customers for the test.
    rows = [(1, dt.datetime(2026, 3, 1, 10, 5), "Anna", "Müller"), (123456, dt.datetime(2026, 12, 31, 23, 59), "O", "K")]
    df = spark.createDataFrame(rows, "n int, ts timestamp, first string, last string")
    got = df.select(
        customer_key(F.col("n")), order_key(F.col("ts"), F.col("n")), full_name(F.col("first"), F.col("last")),
        email_for(F.col("n")), iso_timestamp(F.col("ts")),
    ).collect()
    for (n, ts, first, last), row in zip(rows, got):
        assert tuple(row) == (
            f"C-{n:05d}", f"ORD-{ts:%Y%m%d}-{n:06d}", f"{first} {last}", f"user{n}@example.com",
            ts.replace(tzinfo=dt.timezone.utc).isoformat(timespec="microseconds"),
        )


def test_event_time_accepts_offsets_and_rejects_the_rest(spark):
    texts = ["2026-03-01T10:00:00+00:00", "2026-03-01T10:00:00.5Z", "2026-03-01T12:00:00+02:00",
             "2026-03-01T05:00:00-05:00", "2026-02-30T10:00:00+00:00", "03/15/2026 10:00", "", "nope",
             "2026-03-01 10:00:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(event_time(F.col("t"))).collect()]
    assert got[:4] == [dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 0, 0, 500000),
                       dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10)]
    assert got[4:] == [None] * 5


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1, max_size=40))
def test_cents_are_exact(spark, values):
    amounts = [v / 100 for v in values]
    got = spark.createDataFrame([(a,) for a in amounts], "a double").select(cents(F.col("a")).alias("c")).collect()
    assert [int(r["c"] * 100) for r in got] == values

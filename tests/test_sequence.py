"""The bucketed per-key helpers agree with plain per-key windows, also for a hot key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordertide.operators.sequence import next_row, number_and_next, previous_row, row_number_within, time_bucket


def _data(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 40)}"
        ts = start + dt.timedelta(seconds=rng.randint(0, 5 * 86400))
        rows.append((key, ts, rng.randint(0, 3), i, rng.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "key string, ts timestamp, part int, off long, v string")


ORDER = ["ts", "part", "off"]


def test_previous_and_next_match_lag_and_lead(spark):
    df = _data(spark)
    w = Window.partitionBy("key").orderBy(*ORDER)
    expected = df.select("key", "off", F.lag("v").over(w).alias("p"), F.lead("off").over(w).alias("n"),
                         F.lag("off").over(w).isNotNull().alias("has_p"))
    got = next_row(previous_row(df, ["key"], ORDER, ["v", "off"], time_bucket("ts")), ["key"], ORDER, ["off"],
                   time_bucket("ts"))
    got = got.select("key", "off", F.col("previous")["v"].alias("p"), F.col("next")["off"].alias("n"),
                     F.col("previous").isNotNull().alias("has_p"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_row_number_matches_window(spark):
    df = _data(spark)
    expected = df.select("key", "off", F.row_number().over(Window.partitionBy("key").orderBy(*ORDER)).alias("rn"))
    got = row_number_within(df, ["key"], ORDER, time_bucket("ts"), "rn").select("key", "off", "rn")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_number_and_next_matches_windows(spark):
    df = _data(spark)
    w = Window.partitionBy("key").orderBy(*ORDER)
    expected = df.select("key", "off", F.row_number().over(w).alias("rn"), F.lead("ts").over(w).alias("n"))
    got = number_and_next(df, ["key"], ORDER, ["ts"], time_bucket("ts"), "rn")
    got = got.select("key", "off", "rn", F.col("next")["ts"].alias("n"))
    assert sorted(got.collect()) == sorted(expected.collect())

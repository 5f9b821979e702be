"""Connected groups of rows that are linked in pairs, for keys of any sortable type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """member and its group (the smallest member reachable) for all keys of the links (a, b).

    Every member starts with its smallest neighbour as a label. In each step it takes over the
    smallest label among its neighbours and the label that its own label has by now, so labels
    travel along chains in jumps. `stored` writes each step where all executors can read it.
    """
    both = stored(
        links.select(F.col("a").alias("member"), F.col("b").alias("other"))
        .union(links.select("b", "a")).where("member <> other").distinct())
    labels = stored(both.groupBy("member").agg(F.least("member", F.min("other")).alias("label")))
    while True:
        jumped = labels.join(labels.select(F.col("member").alias("label"), F.col("label").alias("next")), "label").select(
            "member", "label", "next")
        near = both.join(labels.select(F.col("member").alias("other"), "label"), "other").groupBy("member").agg(
            F.min("label").alias("near"))
        step = stored(jumped.join(near, "member").select(
            "member", F.least("next", "near").alias("label"), (F.least("next", "near") < F.col("label")).alias("moved")))
        labels = step.select("member", "label")
        if step.where("moved").isEmpty():
            return labels.select("member", F.col("label").alias("group"))

"""Row-level joins to a dimension when a few keys hold much of the fact rows.

A customer with a tenth of all orders, or a best-selling product, would put all of its
rows into one task of a shuffle join. Adaptive execution can split such a partition only
when both join inputs are plain shuffles; a dimension that comes out of an aggregate or
a window (as the current tables do) is joined without that split. So hot keys are split
off explicitly:

1. rows are counted per key (aggregated partially before the shuffle);
2. keys holding more than `hot_share` of all rows are hot; there are fewer than
   1 / hot_share of them, so their dimension rows (one per key) have a proven bound and
   are broadcast;
3. hot fact rows join that broadcast without any shuffle, the other rows take an
   ordinary shuffle join, and the two results are unioned.

The facts are read three times (count, hot, rest); pass a written or cheaply
recomputed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of all fact rows above which a key is joined by broadcast (fewer than 1000 keys).
HOT_SHARE = 0.001


def hot_keys(facts: DataFrame, key: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than `hot_share` of the rows of `facts` (fewer than 1 / hot_share)."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("n")).first()["n"] or 0
    return counts.where(F.col("_rows") > F.lit(total * hot_share)).select(key)


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str, how: str = "left", hot_share: float = HOT_SHARE) -> DataFrame:
    """facts ⋈ dimension on `key` (one dimension row per key), with hot keys split off."""
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    hot = F.broadcast(hot_keys(facts, key, hot_share))
    hot_dimension = F.broadcast(dimension.join(hot, key, "left_semi"))
    hot_rows = facts.join(hot, key, "left_semi").join(hot_dimension, key, how)
    other_rows = facts.join(hot, key, "left_anti").join(dimension, key, how)
    return hot_rows.unionByName(other_rows)

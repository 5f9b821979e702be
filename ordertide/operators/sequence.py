"""Ordered operations within a key that stay balanced when one key is huge.

A window partitioned by the key alone sends every row of a key to one task; a customer
with a tenth of all events would make that one task a tenth of the job. These helpers
partition the row-level window by (key, time bucket) instead, summarise each bucket to a
single row, and only run a key-level window over those summaries (one row per bucket).
The results equal a plain window over the key ordered by `order_by`, provided the bucket
never decreases along that order (a truncation of the leading timestamp does that).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str, unit: str = "minute") -> Column:
    """The default bucket: the leading order column truncated to `unit` (UTC).

    A minute keeps each (key, bucket) window small even when one key holds a large share
    of all rows; the key-level window then sees at most one row per active minute.
    """
    return F.date_trunc(unit, F.col(ts))


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bucket", bucket)


def previous_row(
    df: DataFrame, keys: list[str], order_by: list[str], values: list[str], bucket: Column, name: str = "previous"
) -> DataFrame:
    """Add struct column `name`: `values` of the previous row of the same key, or null."""
    return _neighbour(df, keys, order_by, values, bucket, name, forward=False)


def next_row(
    df: DataFrame, keys: list[str], order_by: list[str], values: list[str], bucket: Column, name: str = "next"
) -> DataFrame:
    """Add struct column `name`: `values` of the next row of the same key, or null."""
    return _neighbour(df, keys, order_by, values, bucket, name, forward=True)


def _neighbour(
    df: DataFrame, keys: list[str], order_by: list[str], values: list[str], bucket: Column, name: str, forward: bool
) -> DataFrame:
    row = F.struct(*[F.col(v) for v in values])
    order = F.struct(*[F.col(c) for c in order_by])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    edge_order = [F.col(c).desc() for c in order_by] if forward else [F.col(c) for c in order_by]
    edge_window = Window.partitionBy(*keys, "_bucket").orderBy(*edge_order)
    staged = (
        _bucketed(df, bucket)
        .withColumn("_near", (F.lead if forward else F.lag)(row).over(in_bucket))
        .withColumn("_at_edge", F.row_number().over(edge_window) == 1)
    )
    # The bucket's row nearest to the neighbouring bucket: its first row when looking
    # back from the next bucket, its last row when looking forward from the previous.
    pick = F.min_by if forward else F.max_by
    summaries = staged.groupBy(*keys, "_bucket").agg(pick(row, order).alias("_edge_row"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summaries = summaries.select(
        *keys, "_bucket", (F.lead if forward else F.lag)("_edge_row").over(across).alias("_across")
    )
    joined = staged.join(summaries, [*keys, "_bucket"], "left")
    value = F.when(F.col("_at_edge"), F.col("_across")).otherwise(F.col("_near"))
    return joined.withColumn(name, value).drop("_near", "_at_edge", "_across", "_bucket")


def row_number_within(
    df: DataFrame, keys: list[str], order_by: list[str], bucket: Column, name: str = "row_number"
) -> DataFrame:
    """Add `name`: 1, 2, 3… per key along `order_by` (ties in order_by numbered arbitrarily)."""
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    staged = _bucketed(df, bucket).withColumn("_local", F.row_number().over(in_bucket))
    sizes = staged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        staged.join(offsets, [*keys, "_bucket"], "left")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_local", "_offset", "_bucket")
    )


def number_and_next(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    values: list[str],
    bucket: Column,
    number: str = "row_number",
    name: str = "next",
) -> DataFrame:
    """`row_number_within` and `next_row` in one pass over the rows.

    One window within (key, bucket), one aggregate per bucket (its size and first row),
    one key-level window over those summaries, and one join.
    """
    row = F.struct(*[F.col(v) for v in values])
    order = F.struct(*[F.col(c) for c in order_by])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    last_first = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).desc() for c in order_by])
    staged = (
        _bucketed(df, bucket)
        .withColumn("_local", F.row_number().over(in_bucket))
        .withColumn("_near", F.lead(row).over(in_bucket))
        .withColumn("_at_end", F.row_number().over(last_first) == 1)
    )
    summaries = staged.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_size"), F.min_by(row, order).alias("_first")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.lead("_first").over(across).alias("_across"),
    )
    joined = staged.join(summaries, [*keys, "_bucket"], "left")
    return (
        joined.withColumn(number, (F.col("_local") + F.col("_offset")).cast("int"))
        .withColumn(name, F.when(F.col("_at_end"), F.col("_across")).otherwise(F.col("_near")))
        .drop("_local", "_near", "_at_end", "_offset", "_across", "_bucket")
    )


def carry_forward(
    df: DataFrame, keys: list[str], order_by: list[str], value: str, bucket: Column, name: str
) -> DataFrame:
    """Add `name`: the last non-null `value` of the same key at or before each row, or null."""
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    staged = _bucketed(df, bucket).withColumn("_near", F.last(value, ignorenulls=True).over(so_far))
    place = F.when(F.col(value).isNotNull(), F.struct(*order_by))
    summaries = staged.groupBy(*keys, "_bucket").agg(F.max_by(value, place).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_across"))
    return (
        staged.join(summaries, [*keys, "_bucket"], "left")
        .withColumn(name, F.coalesce("_near", "_across"))
        .drop("_near", "_across", "_bucket")
    )

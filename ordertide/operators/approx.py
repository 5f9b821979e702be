"""Approximate metrics with bounded memory per group.

Distinct counts use HyperLogLog sketches and quantiles Spark's approximate percentile sketch,
both aggregated partially on the map side. Frequent products use mergeable frequency
summaries (Misra–Gries): each partition keeps at most `counters` products, subtracting
the (counters+1)-th largest count whenever it has more, and the summaries are summed per
product. Every estimate then undercounts by at most n / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions import seconds_between

# log2 of the HyperLogLog register count: 2^16 registers, about 0.4% standard error,
# and exact counting while a day holds few distinct customers.
HLL_LG_K = 16
# Rank accuracy of the quantile sketch (1 / relative rank error).
QUANTILE_ACCURACY = 100_000


def approx_distinct_customers_per_day(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("order_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("double").alias("customers_estimate"))
    )


def _quantiles(df: DataFrame, key: str, value: Column, probs: list[float], names: list[str]) -> DataFrame:
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    return (
        df.where(value.isNotNull())
        .groupBy(key)
        .agg(q.alias("_q"))
        .select(key, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per channel."""
    return _quantiles(orders, "channel", F.col("total_amount"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_order_latency_quantiles(accepted: DataFrame) -> DataFrame:
    """Arrival delay percentiles (seconds) of accepted events per channel, one per record."""
    per_record = (
        accepted.where(F.col("created_at").isNotNull())
        .select(
            "kafka_partition",
            "kafka_offset",
            "channel",
            seconds_between(F.col("kafka_ts"), F.col("created_at")).alias("delay"),
        )
        .distinct()
    )
    return _quantiles(
        per_record, "channel", F.col("delay"), [0.5, 0.95, 0.99], ["p50_seconds", "p95_seconds", "p99_seconds"]
    )


def _frequency_summaries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["product_id"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        # One extra row (product_id null) carries the number of lines the partition read.
        products = [*summary.index.astype(str), None]
        yield pd.DataFrame({"product_id": products, "n": [*summary.values.astype("int64"), seen]})

    return summarise


def approx_top_products(items: DataFrame, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Products holding at least `min_share` of the lines with a product, estimated.

    With the default 2000 counters each estimate is at most 0.05% of the lines below
    its true count, so every product at or above `min_share` is kept (within 5% at the
    1% threshold) and none under three quarters of it. The summaries (at most `counters`
    rows per partition) are checkpointed, so the lines are read once; the line total
    comes from the same summaries.
    """
    products = items.where(F.col("product_id").isNotNull()).select("product_id")
    summaries = products.mapInPandas(_frequency_summaries(counters), "product_id string, n long").checkpoint()
    total = summaries.where(F.col("product_id").isNull()).agg(F.sum("n").alias("n")).first()["n"] or 0
    estimates = (
        summaries.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("n").cast("double").alias("line_count_estimate"))
    )
    return estimates.where(F.col("line_count_estimate") >= F.lit(0.75 * min_share * total))

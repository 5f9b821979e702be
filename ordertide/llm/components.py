"""Connected components of a table of links, by repeated joins on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.session import new_work_dir


def label_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for all nodes of the links (a, b).

    Each step ties the neighbours of a node to the smallest of them: first the larger ones, then
    the smaller ones. The links shrink to a star around each component's smallest node, in a
    number of steps that grows with the logarithm of the component's size. Every step is
    written to the shared folder, so a lost executor costs one step at most.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "links")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def signature(edges: DataFrame) -> tuple:
        total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        return tuple(edges.agg(F.count("*"), total).first())

    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = signature(edges)
    while before[0]:
        both = edges.selectExpr("high as node", "low as other").union(edges.selectExpr("low as node", "high as other"))
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        larger = stored(both.where("other > node").join(least, "node").selectExpr("other as high", "least as low").distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        edges = stored(
            larger.join(least, "high").where("low > least").selectExpr("low as high", "least as low")
            .union(least.selectExpr("high", "least as low")).distinct()
        )
        after = signature(edges)
        if after == before:
            break
        before = after
    return edges.selectExpr("high as node", "low as component").union(
        edges.selectExpr("low as node", "low as component").distinct())

"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of a ring. A row belongs to the arc that its key hashes into. Each
arc may keep a fixed number of rows: its shard's quota (row counts of shards differ by one at
most), shared out in proportion to arc lengths. Rows beyond that continue clockwise and fill
the next free places. Few rows move that way, so adding a shard moves little more than the
rows the new shard must get.

Row placement needs one shuffle, of narrow rows, by arc. What is planned for the whole ring
(arc counts, quotas, places for overflow) has one row per arc, so its size depends on the
number of shards and virtual nodes and never on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16


def ring_arcs(spark, shards: int, virtual_nodes: int) -> DataFrame:
    """Arcs of the ring: arc, shard and the range of cells (first_cell, last_cell) it covers.

    Virtual nodes sit at hashed cells; where two meet, the lower shard stays. The last arc also
    covers the cells after it up to the end of the ring, where the first would begin.
    """
    nodes = spark.range(shards * virtual_nodes).select(
        F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), F.col("id")), F.lit(CELLS)).alias("cell"),
    )
    order = Window.orderBy("cell")
    return (
        nodes.groupBy("cell").agg(F.min("shard").alias("shard"))
        .select(
            F.row_number().over(order).alias("arc"),
            "shard",
            (F.coalesce(F.lag("cell").over(order), F.lit(-1)) + 1).alias("first_cell"),
            F.when(F.lead("cell").over(order).isNull(), CELLS - 1).otherwise(F.col("cell")).alias("last_cell"),
        )
    )


def _plan(arcs: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Per arc: kept rows, the first slot of its rows, and where its overflow goes."""
    everywhere = Window.orderBy("arc").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_shard = Window.partitionBy("shard").orderBy("arc")
    whole_shard = Window.partitionBy("shard")
    length = F.col("last_cell") - F.col("first_cell") + 1
    share = F.sum(length).over(in_shard) / F.sum(length).over(whole_shard)
    quota = F.floor(F.col("total") / shards) + (F.col("shard") < F.col("total") % shards).cast("long")
    ring = Window.orderBy("arc")
    turned = Window.orderBy(F.col("arc") <= F.col("start"), "arc")
    return (
        arcs.join(counts, "arc", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("total", F.sum("n").over(everywhere))
        .withColumn("upto", F.round(share * quota).cast("long"))
        .withColumn("slot", F.coalesce(F.lag("upto").over(in_shard), F.lit(0)))
        .withColumn("quota", F.col("upto") - F.col("slot"))
        .withColumn("over", F.greatest(F.col("n") - F.col("quota"), F.lit(0)))
        .withColumn("free", F.greatest(F.col("quota") - F.col("n"), F.lit(0)))
        .withColumn("carried", F.sum(F.col("over") - F.col("free")).over(ring))
        # Starting right after the arc where the carried overflow is lowest, no free place comes
        # before the rows that fill it.
        .withColumn("start", F.min(F.struct("carried", "arc")).over(everywhere)["arc"])
        .withColumn("over_from", F.sum("over").over(turned) - F.col("over"))
        .withColumn("free_from", F.sum("free").over(turned) - F.col("free"))
    )


def _moves(plan: DataFrame) -> DataFrame:
    """Per arc with overflow, its pieces: overflow rows from `piece` on go to one free range."""
    leaving = plan.where("over > 0").select(
        F.col("over_from").alias("at"), F.struct("arc", "over_from", "quota").alias("source"),
        F.lit(None).cast("struct<shard:int,slot:bigint,free_from:bigint>").alias("target"),
    )
    entering = plan.where("free > 0").select(
        F.col("free_from").alias("at"), F.lit(None).cast("struct<arc:int,over_from:bigint,quota:bigint>").alias("source"),
        F.struct("shard", (F.col("slot") + F.col("n")).alias("slot"), "free_from").alias("target"),
    )
    so_far = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    pieces = (
        leaving.unionByName(entering)
        .select("at", F.last("source", True).over(so_far).alias("s"), F.last("target", True).over(so_far).alias("t"))
        .where("s is not null and t is not null").distinct()
    )
    return pieces.groupBy(F.col("s.arc").alias("arc")).agg(
        F.reverse(F.array_sort(F.collect_list(F.struct(
            (F.col("at") - F.col("s.over_from") + F.col("s.quota")).alias("rank"),
            F.col("t.shard").alias("shard"),
            (F.col("t.slot") + F.col("at") - F.col("t.free_from")).alias("slot"),
        )))).alias("moves")
    )


def place_rows(rows: DataFrame, key: str, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard) to every row.

    Row counts of any two shards differ by at most one. A null key is a key like any other.
    Rows with the same key are ordered by all their columns, and equal rows get any order.
    Columns named like those added are replaced. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    spark = rows.sparkSession
    arcs = ring_arcs(spark, shards, virtual_nodes)
    cells = arcs.select("arc", F.explode(F.sequence("first_cell", "last_cell")).alias("__cell"))
    placed = (
        rows.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit("key"), F.col(key)).alias("hash"))
        .withColumn("__cell", F.pmod("hash", F.lit(CELLS)))
    )
    counts = (
        placed.groupBy("__cell").agg(F.count("*").alias("n"))
        .join(cells, "__cell").groupBy("arc").agg(F.sum("n").alias("n"))
    )
    plan = _plan(arcs, counts, shards)
    plan = plan.select("arc", "shard", "slot", "quota").join(_moves(plan), "arc", "left")
    by_cell = F.broadcast(cells.join(plan, "arc"))
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("hash", "row")) - 1
    move = F.filter("moves", lambda m: m["rank"] <= F.col("rank"))[0]
    return (
        placed.join(by_cell, "__cell").withColumn("rank", rank)
        .withColumn("move", F.when(F.col("rank") >= F.col("quota"), move))
        .select(
            "row.*",
            F.coalesce("move.shard", "shard").alias("shard"),
            F.when(F.col("move").isNull(), F.col("slot") + F.col("rank"))
            .otherwise(F.col("move.slot") + F.col("rank") - F.col("move.rank")).alias("slot"),
        )
    )


def shard_documents(documents: DataFrame, shards: int = 40, virtual_nodes: int = 128) -> DataFrame:
    """The place of every document in `shards` shards of equal row counts.

    Returns doc_id, size (UTF-8 bytes of the text, 0 for null, plus 16 for its header),
    text_crc32, law ('rows': counts differ by one at most), shard, slot and grown_shard (null:
    a placement that bounds loads depends on all rows, so it isn't given for other counts).
    """
    narrow = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
    )
    return place_rows(narrow, "doc_id", shards, virtual_nodes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

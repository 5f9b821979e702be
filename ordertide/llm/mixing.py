"""Mixing sources to target weights by capped water-filling.

Every source gets its share of the mix by weight. Sources whose share is more than their texts
repeated `most_epochs` times are held at that, and what they leave is shared again among the others,
until nobody is above. A source is then repeated whole as often as it fits. The rest comes from a
seeded order of its documents: the first of them are taken once more, and the document where the
target is reached gives only its first words. So every source meets its target to the word.

A source may hold most of the documents. Its order is never sorted whole: sizes are first added up per
range of the order, and only the range where the target falls is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.scratch import stored

#: Words: runs of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12


def source_key(source: str | Column = "source") -> Column:
    """A key under which a null source is a source of its own, after all others."""
    source = F.col(source) if isinstance(source, str) else source
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def measured(documents: DataFrame, seed: int, others: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, source_key, size in words, and the document's place in the seeded order of its source."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), source_key().alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
        *[value.alias(name) for name, value in (others or {}).items()])


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """source_key, source_size and `number`: the source's place, from 0, by code point with null last.

    The sources are sorted in parallel; only one row per sorted part is numbered in one place.
    """
    sources = stored(
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        .orderBy("source_key").withColumn("at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("at", 33)
    parts = sources.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return sources.withColumn("part", part).join(parts, "part").select(
        "source_key", "source_size", (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("number"))


def fill_targets(sources: DataFrame, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """Adds `target` to sources (source_size, weight): the words that each gives to the mix.

    The mix has `share` times the words of all sources, or less if the sources with a positive weight
    can't fill that in `most_epochs` repetitions. Null and negative weights count as zero.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    cap = F.col("source_size") * F.lit(float(most_epochs))
    wanted = share * (sources.agg(F.sum("source_size").alias("n")).first()["n"] or 0)
    level, held = 0.0, -1
    while True:
        full = cap <= weight * level
        now = sources.agg(
            F.count_if(full).alias("held"), F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("words"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("weight")).first()
        if now["held"] == held or not now["weight"]:
            return sources.withColumn("target", F.when(full, cap).otherwise(weight * level))
        held, level = now["held"], max(level, (wanted - now["words"]) / now["weight"])


def cut_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: how often all of it is taken, and the place in its order up to which it is once more.

    cut_place is that of the document that gives only `cut_words` words, `cut_size` of which it has;
    documents before it are taken once more, those after it aren't. It is null if there is no rest.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    planned = sources.withColumn("epochs", whole.cast("long")).withColumn(
        "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    reach = F.shiftright("place", 64 - RANGE_BITS)
    by_reach = Window.partitionBy("source_key").orderBy("reach")
    crossed = (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest"))
    ranges = stored(
        sizes.groupBy("source_key", reach.alias("reach")).agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(by_reach))
        .join(planned.where("rest > 0").select("source_key", "rest"), "source_key").where(crossed)
        .select("source_key", "reach", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest")), "ranges")
    by_place = Window.partitionBy("source_key").orderBy("place")
    cuts = (
        sizes.withColumn("reach", reach).join(ranges, ["source_key", "reach"])
        .groupBy("source_key", "rest", "place").agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(by_place)).where(crossed)
        .select("source_key", F.col("place").alias("cut_place"), F.col("words").alias("cut_size"),
                (F.col("rest") - F.col("upto") + F.col("words")).alias("cut_words"))
    )
    return planned.join(cuts, "source_key", "left").drop("rest")


def plan_sources(sizes: DataFrame, weights: Callable[[DataFrame], DataFrame], share: float, most_epochs: float) -> DataFrame:
    """What each source gives, from its documents' sizes and places."""
    sources = fill_targets(stored(weights(numbered_sources(sizes)), "weighted"), share, most_epochs)
    return stored(cut_sources(sizes, sources), "cuts")


def more_words() -> Column:
    """Words of a document's further, mostly shortened repetition, next to its source's plan."""
    part = F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size"))
    place = F.col("place")
    return F.when(place < F.col("cut_place"), F.col("size")).when(place == F.col("cut_place"), part).otherwise(0).cast("long")


def plan_mix(
    documents: DataFrame, weights: Callable[[DataFrame], DataFrame], share: float = 1.5, most_epochs: float = 2.0, seed: int = 1
) -> DataFrame:
    """What a mix of `share` times all words takes of every document.

    weights: adds the column weight to a table of sources (source_key, source_size, number).
    Returns doc_id, size (words), source_size, target (words its source gives), epochs (whole
    repetitions), more (words of a further one) and taken (all words taken). Null texts have no
    words; null sources are one source. Rows that neither doc_id nor text tells apart share evenly
    what is left for them, so every run takes the same.
    """
    sizes = stored(measured(documents, seed), "sizes")
    plan = plan_sources(sizes, weights, share, most_epochs)
    return sizes.join(plan, "source_key").withColumn("more", more_words()).select(
        "doc_id", "size", "source_size", "target", "epochs", "more",
        (F.col("epochs") * F.col("size") + F.col("more")).alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    return F.regexp_substr(text, F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*" + WORD + "){"), n.cast("string"), F.lit("}+")))


def mix_documents(
    documents: DataFrame, weights: Callable[[DataFrame], DataFrame], share: float = 1.5, most_epochs: float = 2.0, seed: int = 1
) -> DataFrame:
    """The mix itself: doc_id, source, repetition (from 1) and text, for every whole or shortened repetition."""
    plan = plan_sources(stored(measured(documents, seed), "sizes"), weights, share, most_epochs)
    columns = {c: F.col(c) for c in ("source", "text")}
    rows = measured(documents, seed, columns).join(plan, "source_key").withColumn("more", more_words())
    times = F.col("epochs") + (F.col("more") > 0).cast("long")
    text = F.when(F.col("repetition") <= F.col("epochs"), F.col("text")).otherwise(first_words(F.col("text"), F.col("more")))
    return rows.where(times > 0).withColumn("repetition", F.explode(F.sequence(F.lit(1).cast("long"), times))).select(
        "doc_id", "source", "repetition", text.alias("text"))

"""Near-duplicate texts by SimHash fingerprints and tables of distances to pivots.

Every distinct fingerprint is stored once, with its Hamming distances to a fixed set of
reference fingerprints (pivots). If two fingerprints differ in k bits, no two distances to the
same pivot differ by more than k; pairs that break this are discarded before their bits are
compared. Pairs are met only where they can be near: of `max_bits + 2` blocks of the 64 bits,
near fingerprints share two whole blocks at least, so they are joined on every two blocks.

A key may be crowded, as when a template has thousands of slightly different copies. There,
pairs are not enumerated. Fingerprints at most two bits apart meet in a value that is at most
one bit from each, and no value is near more than 65 fingerprints. Where only one bit may differ,
the value must be a fingerprint itself, and the others are linked to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.components import label_components
from ordertide.llm.tokens import forget_encoders
from ordertide.session import new_work_dir

SEED = 42
PIVOTS = np.random.default_rng(7).integers(-(2**63), 2**63, 16).tolist()
MOST_IN_KEY = 256


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text's lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) < shingle:
        hashes = np.array([xxhash.xxh64_intdigest(line, SEED)], np.uint64)
    else:
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        end = np.cumsum(size) - 1
        start = (end - size + 1)[: len(words) - shingle + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(line[a:b], SEED) for a, b in zip(start, end[shingle - 1 :].tolist())), np.uint64, len(start))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_documents(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint (bigint) of every whole text; null texts have no words."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            marks = [simhash(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(fingerprints, "doc_id bigint, fingerprint bigint")


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def pivot_table(fingerprints: DataFrame) -> DataFrame:
    """Distinct fingerprints with their distances to the pivots."""
    distances = F.array(*[differing_bits(F.col("fingerprint"), F.lit(p)).cast("byte") for p in PIVOTS])
    return fingerprints.select("fingerprint").distinct().withColumn("distances", distances)


def near_pairs(table: DataFrame, max_bits: int = 2, most_in_key: int = MOST_IN_KEY) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within `max_bits` bits.

    Every link is a pair of near fingerprints, and every near pair is connected by links.
    Crowded keys are handled for up to two bits.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    width = 64 // (max_bits + 2)
    blocks = [(at * width, width if at < max_bits + 1 else 64 - at * width) for at in range(max_bits + 2)]

    def key(number: int, pair: tuple) -> Column:
        mask = sum(((1 << size) - 1) << at for at, size in pair)
        mask -= (1 << 64) * (mask >> 63)
        return F.struct(F.lit(number).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))

    keyed = table.withColumn("key", F.explode(F.array(*[
        key(number, pair) for number, pair in enumerate(combinations(blocks, 2))])))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    path = new_work_dir(table.sparkSession, "shared-blocks")
    keyed.join(sizes, "key").write.parquet(path)
    keyed = table.sparkSession.read.parquet(path)
    sparse = keyed.where(F.col("n") <= most_in_key)
    a, b = sparse.alias("a"), sparse.alias("b")
    apart = F.exists(
        F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)), lambda d: d > max_bits)
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & ~apart)
        .where(differing_bits(F.col("a.fingerprint"), F.col("b.fingerprint")) <= max_bits)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << k) - (1 << 64) * (k == 63)) for k in range(64)])
    crowded = keyed.where(F.col("n") > most_in_key).select("fingerprint").distinct()
    met = crowded.select("fingerprint", F.explode(flips).alias("flip")).withColumn(
        "meeting", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    met = met.groupBy("meeting").agg(F.array_sort(F.collect_list("fingerprint")).alias("near")).where(F.size("near") > 1)
    if max_bits == 2:
        chained = F.expr("transform(slice(near, 2, size(near)), (x, i) -> struct(near[i] as a, x as b))")
        stars = met.select(F.explode(chained).alias("p")).select("p.a", "p.b")
    else:
        stars = met.where(F.array_contains("near", F.col("meeting"))).select("meeting", F.explode("near").alias("other")).select(
            F.least("meeting", "other").alias("a"), F.greatest("meeting", "other").alias("b"))
    stars = stars.where((F.col("a") < F.col("b")) & (differing_bits(F.col("a"), F.col("b")) <= max_bits))
    return pairs.unionByName(stars).distinct()


def group_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most `max_bits` bits; component_id is
    the smallest doc_id reachable by links, the document's own included. Repeated doc_ids keep
    their rows. Null doc_ids are never smallest, unless a component has no other.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "fingerprints")
    fingerprint_documents(documents, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    links = near_pairs(pivot_table(marked), max_bits)
    labels = label_components(links)
    smallest = (
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
        .join(labels, F.col("fingerprint") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    by_component = smallest.groupBy("component").agg(
        F.min("first_doc").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    path = new_work_dir(spark, "components")
    (
        smallest.join(by_component, "component", "left")
        .select("fingerprint", F.coalesce("component_id", "first_doc").alias("component_id"))
        .write.parquet(path)
    )
    return marked.join(spark.read.parquet(path), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Removal of repeated passages by content-defined chunks.

A gear rolling hash runs over the bytes of each text. A chunk ends at the word whose hash value
is the lowest among its neighbours, so boundaries follow the content: after an insertion they
fall in step again within a few words. Chunks are compared by digest. The first occurrence of a
chunk (lowest doc_id, then row and position) stays. Later ones are removed where they form an unbroken
passage of at least `least_words` words. A shared passage loses a few words at either end to
chunks that reach beyond it, so ask for less than the length that must be caught: with the
default, passages of 50 words and more are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.words import NON_SPACE_BYTES, joined, sequence_hash, slices, words_of
from ordertide.session import new_work_dir

GEAR = np.random.default_rng(32).integers(0, 2**16, 256, dtype=np.uint16)
#: Most cut passages that are sent to the texts (about 50 MB); with more, texts and cuts are shuffled.
MOST_SENT = 2_000_000
REACH = 3
LEAST_WORDS = 20


def gear_hash(buffer: np.ndarray) -> np.ndarray:
    """At each byte the 16-bit gear hash, (hash << 1) + GEAR[byte], of the 16 bytes up to it."""
    out = GEAR[buffer]
    for shift in (1, 2, 4, 8):
        out[shift:] = out[shift:] + (out[:-shift] << np.uint16(shift))
    return out


def chunk_ends(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Word numbers that end a chunk: local minima of the hash, and the last word of each text."""
    lowest = np.ones(len(values), bool)
    for k in range(1, REACH + 1):
        same = text[k:] == text[:-k]
        lowest[k:] &= ~same | (values[k:] < values[:-k])
        lowest[:-k] &= ~same | (values[:-k] <= values[k:])
    if len(lowest):
        lowest[-1] = True
        lowest[:-1] |= text[1:] != text[:-1]
    return np.flatnonzero(lowest)


def chunk_documents(documents: DataFrame, row: Column) -> DataFrame:
    """row, doc_id, text_key, and for each chunk its digest, word count and byte range in the text."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(3).cast(pa.binary()).to_pylist()]
            for first, last in slices(np.array([len(t) for t in texts])):
                # An empty text in front, so that the first text's hashes begin like all others'.
                buffer, ends = joined([b"", *texts[first:last]])
                words = words_of(buffer, ends, NON_SPACE_BYTES)
                words = words._replace(text=words.text - 1)
                end = chunk_ends(gear_hash(buffer)[words.end - 1], words.text) + 1
                start = np.concatenate([[0], end[:-1]]).astype(np.int64)
                digest = sequence_hash(words.hash, start, end).view(np.int64)
                owner = words.text[start] if len(start) else start
                base = ends[:-1][owner]
                offsets = pa.array(np.searchsorted(owner, np.arange(last - first + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (
                    digest, (end - start).astype(np.int32), (words.start[start] - base).astype(np.int32),
                    (words.end[end - 1] - base).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k)[first:last] for k in range(3)), *lists],
                    names=["row", "doc_id", "text_key", "digests", "n_words", "starts", "ends"])

    rows = documents.select(
        row.cast("long").alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(
        chunks, "row bigint, doc_id bigint, text_key bigint, "
        "digests array<bigint>, n_words array<int>, starts array<int>, ends array<int>")


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS, row: str | None = None) -> DataFrame:
    """Passages of later documents, or further on in the same one, that stand elsewhere already.

    Returns doc_id, start and end (byte range in the UTF-8 text), n_words, kept_doc_id (the
    document that keeps the passage's first chunk), text_key and row. Null and blank texts have no
    passages. Rows that share a doc_id, or have none, are compared like different documents.
    `row` names a stored column that numbers the rows; without it they are numbered here.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    chunked = stored(chunk_documents(documents, F.col(row) if row else F.monotonically_increasing_id()), "chunks")
    place = F.struct("doc_id", "row", "at")
    known = stored(
        chunked.select("doc_id", "row", F.posexplode("digests").alias("at", "digest"))
        .groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
        .select(
            "digest", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.row").alias("kept_row"),
            F.col("first.at").alias("kept_at")), "repeated")
    later = (
        chunked.select("row", F.posexplode("digests").alias("at", "digest"))
        .join(known, "digest")
        .where((F.col("row") != F.col("kept_row")) | (F.col("at") != F.col("kept_at")))
    )
    run = F.col("at") - F.row_number().over(Window.partitionBy("row").orderBy("at"))
    passages = later.select("row", "at", "kept_doc_id", run.alias("run")).groupBy("row", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min_by("kept_doc_id", "at").alias("kept_doc_id"))
    inside = F.slice("n_words", F.col("first") + 1, F.col("last") - F.col("first") + 1)
    return (
        passages.join(chunked.select("row", "doc_id", "text_key", "n_words", "starts", "ends"), "row")
        .select(
            "doc_id", F.get("starts", F.col("first")).alias("start"), F.get("ends", F.col("last")).alias("end"),
            F.aggregate(inside, F.lit(0).cast("long"), lambda n, x: n + x).alias("n_words"), "kept_doc_id", "text_key", "row")
        .where(F.col("n_words") >= least_words)
    )


def remove_passages(documents: DataFrame, passages: DataFrame, row: str | None = None) -> DataFrame:
    """The documents without the given byte ranges; texts without any keep every byte.

    Removed passages leave a line break. Other columns stay as they are. `row` is the column that
    was given to repeated_passages. Without it rows are known by doc_id and text: if rows may share
    both, give it, or the copy that should stay is cut too. `passages` should be a stored table: it is
    counted first, so that whole texts needn't move when there are few cuts.
    """
    keys = [F.col("row").alias("__own")] if row else [F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key")]
    cuts = passages.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("__cuts"))

    data, size = F.encode("text", "UTF-8"), F.octet_length("text")

    def part(i):
        after = F.coalesce(F.get("__cuts", i - 1)["end"], F.lit(0))
        return F.btrim(F.decode(F.substring(data, after + 1, F.coalesce(F.get("__cuts", i)["start"], size) - after), "UTF-8"), F.lit(" \t\n\x0b\f\r"))

    parts = F.filter(F.transform(F.sequence(F.lit(0), F.size("__cuts")), part), lambda p: p != "")
    if row:
        same = documents[row] == F.col("__own")
    else:
        same = documents["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(documents["text"]) == F.col("__key"))
    if passages.limit(MOST_SENT + 1).count() <= MOST_SENT:
        cuts = F.broadcast(cuts)
    shortened = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.array_join(parts, "\n"))
    return documents.join(cuts, same, "left").withColumn("text", shortened).drop("__own", "__doc", "__key", "__cuts")

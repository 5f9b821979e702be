"""Benchmark passages in training texts, found with a distributed positional inverted index.

The index is partitioned by documents: each stored row holds the postings of one block of
texts (sorted terms, and for each its word positions). A phrase is searched in every block,
starting from its rarest word there and intersecting the position lists of the others, shifted
by their place in the phrase. Phrases are the stated queries of the search. They are handled in
parts of bounded size. The index holds only the terms that the phrases use, unless these are
too many to send to every task; then it holds all terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.words import ALNUM_BYTES, joined, slices, words_of
from ordertide.session import new_work_dir

PART_WORDS = 500_000
MOST_TERMS = 2_000_000
INDEX_SCHEMA = (
    "docs array<bigint>, doc_ends array<bigint>, terms array<bigint>, term_ends array<bigint>, positions array<int>"
)


def lower_ascii(texts: pa.Array) -> list[bytes]:
    return [(t or b"").lower() for t in texts.cast(pa.binary()).to_pylist()]


def term_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The word hashes of each text, in order."""
    buffer, ends = joined(texts)
    words = words_of(buffer, ends, ALNUM_BYTES)
    return np.split(words.hash, np.searchsorted(words.text, np.arange(1, len(texts)))) if texts else []


def build_index(documents: DataFrame, terms: np.ndarray | None = None, key: str = "doc_id") -> DataFrame:
    """Postings of the given term hashes, or of all terms, one row per block of documents.

    Word positions count through the block; doc_ends holds where each document's words end.
    """
    only = None if terms is None else documents.sparkSession.sparkContext.broadcast(np.unique(terms))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), lower_ascii(batch.column(1))
            for first, last in slices(np.array([len(t) for t in texts])):
                buffer, ends = joined(texts[first:last])
                words = words_of(buffer, ends, ALNUM_BYTES)
                wanted = np.unique(words.hash) if only is None else only.value
                place = np.searchsorted(wanted, words.hash)
                found = np.flatnonzero(np.append(wanted, np.uint64(0))[place] == words.hash)
                found = found[place[found] < len(wanted)]
                found = found[np.argsort(place[found], kind="stable")]
                distinct, counts = np.unique(place[found], return_counts=True)
                columns = [
                    ids[first:last], np.searchsorted(words.text, np.arange(last - first), "right"),
                    wanted[distinct].view(np.int64), np.cumsum(counts), found.astype(np.int32),
                ]
                kinds = [pa.int64()] * 4 + [pa.int32()]
                names = ["docs", "doc_ends", "terms", "term_ends", "positions"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds)], names=names)

    return documents.select(F.col(key).cast("long"), "text").mapInArrow(index, INDEX_SCHEMA)


class Phrases:
    """Phrases of equal length as rows of term numbers, each with the items it belongs to."""

    def __init__(self, runs: list[np.ndarray], window: int | None):
        """window: cut longer runs into all windows of this many words."""
        self.terms = np.unique(np.concatenate([*runs, np.empty(0, np.uint64)]))
        rows: dict[tuple[int, ...], set[int]] = {}
        for item, run in enumerate(runs):
            numbers = np.searchsorted(self.terms, run).tolist()
            size = min(len(numbers), window or len(numbers))
            for at in range(len(numbers) - size + 1 if size else 0):
                rows.setdefault(tuple(numbers[at : at + size]), set()).add(item)
        self.groups = []
        for size in sorted({len(r) for r in rows}):
            same = [r for r in rows if len(r) == size]
            self.groups.append((np.array(same), [sorted(rows[r]) for r in same]))


def _exact(lists: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """First positions where the words of a phrase follow each other."""
    at = lists[order[0]] - order[0]
    for k in order[1:]:
        place = np.searchsorted(lists[k], at + k)
        place[place == len(lists[k])] = 0
        at = at[lists[k][place] == at + k]
        if not len(at):
            break
    return at


def _near(lists: list[np.ndarray], order: np.ndarray, near: int) -> np.ndarray:
    """Positions of the rarest word that have every other word at most `near` words away."""
    at = lists[order[0]]
    for k in order[1:]:
        at = at[np.searchsorted(lists[k], at - near) < np.searchsorted(lists[k], at + near, "right")]
        if not len(at):
            break
    return at


def search(index: DataFrame, phrases: Phrases, item_ids: list, near: int | None = None) -> DataFrame:
    """Where phrases occur: block, row (document within the block), item_id, first word, n words.

    Overlapping and adjoining occurrences of one item are one row. With `near`, a match is an
    occurrence of the phrase's rarest word with all its other words at most `near` words away,
    in any order; its row has that word alone.
    """
    query = index.sparkSession.sparkContext.broadcast((phrases, item_ids))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, item_ids = query.value
        for batch in batches:
            for row in range(batch.num_rows):
                block, ends, terms, term_ends, positions = (
                    batch.column(0)[row].as_py(), *(batch.column(k)[row].values.to_numpy() for k in range(1, 5)))
                used = np.flatnonzero(np.isin(terms.view(np.uint64), phrases.terms))
                numbers = np.searchsorted(phrases.terms, terms.view(np.uint64)[used])
                sizes = np.diff(term_ends, prepend=0)[used]
                count = np.zeros(len(phrases.terms), np.int64)
                count[numbers] = sizes
                lists = {t: positions[end - n : end].astype(np.int64) for t, end, n in zip(
                    numbers.tolist(), term_ends[used].tolist(), sizes.tolist())}
                found = []
                for rows, items in phrases.groups:
                    for k in np.flatnonzero((count[rows] > 0).all(axis=1)):
                        own = [lists[t] for t in rows[k].tolist()]
                        order = np.argsort(count[rows[k]], kind="stable")
                        at = _exact(own, order) if near is None else _near(own, order, near)
                        size = len(own) if near is None else 1
                        doc = np.searchsorted(ends, at, "right")
                        same = doc == np.searchsorted(ends, at + size - 1, "right")
                        if same.any():
                            found += [(np.full(same.sum(), i), doc[same], at[same], at[same] + size) for i in items[k]]
                if not found:
                    continue
                item, doc, at, end = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((at, doc, item))
                item, doc, at, end = item[order], doc[order], at[order], end[order]
                new = np.ones(len(at), bool)
                new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] > end[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at)) - 1
                begin = np.concatenate([[0], ends])[doc[first]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first), block)), pa.array(doc[first].astype(np.int32)),
                    pa.array([item_ids[i] for i in item[first].tolist()], pa.string()),
                    pa.array(at[first] - begin), pa.array(end[last] - at[first]),
                ], names=["block", "row", "item_id", "first_word", "n"])

    return index.select("block", "doc_ends", "terms", "term_ends", "positions").mapInArrow(
        find, "block bigint, row int, item_id string, first_word bigint, n bigint")


def item_parts(items: DataFrame, most_words: int = PART_WORDS) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and term hashes of the test items, in parts of about `most_words` words."""
    ids, runs, total = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row.item_id)
        runs += term_hashes([(row.text or "").encode().lower()])
        total += len(runs[-1])
        if total >= most_words:
            yield ids, runs
            ids, runs, total = [], [], 0
    if ids or not total:
        yield ids, runs


def item_terms(items: DataFrame, most: int = MOST_TERMS) -> np.ndarray | None:
    """All distinct term hashes of the test items; None if there are more than `most`."""
    terms = np.empty(0, np.uint64)
    for _, runs in item_parts(items):
        terms = np.unique(np.concatenate([terms, *runs]))
        if len(terms) > most:
            return None
    return terms


def find_contamination(
    documents: DataFrame, items: DataFrame, window: int = 13, least_percent: int = 5,
    part_words: int = PART_WORDS, most_terms: int = MOST_TERMS,
) -> DataFrame:
    """How much of every document lies in passages of `window` words that test items contain.

    Returns one row per document: doc_id, n_words, n_hit (words inside any such passage),
    n_items, items_sha256 (of the items' ids, sorted as text and comma-joined), contaminated
    (at least `least_percent` percent of the words are hit) and item_ids. Items shorter than a
    window match as a whole. Null texts have no words; items with a null id count as hits only.
    Items are searched in parts of about `part_words` words; the index holds all terms of the
    documents if the items have more than `most_terms`.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "postings")
    postings = build_index(documents, item_terms(items, most_terms))
    postings.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    index = spark.read.parquet(path)
    found = reduce(DataFrame.unionByName, (
        search(index, Phrases(runs, window), ids) for ids, runs in item_parts(items, part_words)))
    before = Window.partitionBy("block", "row").orderBy("first_word", "n", "item_id").rowsBetween(
        Window.unboundedPreceding, -1)
    end = F.col("first_word") + F.col("n")
    hits = (
        found.withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy("block", "row").agg(
            F.sum(F.greatest(end - F.greatest("first_word", "reached"), F.lit(0))).alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    rows = index.select("block", "doc_ends", F.posexplode("docs").alias("row", "doc_id")).select(
        "block", "row", "doc_id",
        (F.get("doc_ends", F.col("row")) - F.coalesce(F.get("doc_ends", F.col("row") - 1), F.lit(0))).alias("n_words"),
    )
    n_hit, item_ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(hits, ["block", "row"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * least_percent)).alias("contaminated"),
        item_ids.alias("item_ids"),
    )

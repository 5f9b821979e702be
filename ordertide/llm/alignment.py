"""How two tokenizers cut the same texts: token groups with common borders, and corpus-wide links.

Both tokenizers' ids of many texts lie in Arrow lists. Flattened, with the number of the list each
id came from and a running sum of token bytes restarted at every text, they become two tables of
token ends. A hash join of the tables on (document, end) finds where both tokenizers cut. Between two
neighbouring cuts of either lies exactly one pair of overlapping tokens, a link. Link counts are
grouped within each block of texts; Spark adds up the blocks' counts.

The work is done in blocks of bounded size. Only a block's distinct links are looked up in the
corpus-wide counts, not every occurrence.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm.scratch import stored
from ordertide.llm.words import slices

BLOCK_BYTES = 2_000_000
MOST_KEPT_BYTES = 50_000_000
#: White space before a space, where a text must not be cut: tokens may cross it.
SPACE_RUN = re.compile(r"\s ")
#: The places before a space where neither tokenizer has a token that crosses.
CUT = re.compile(r"(?<=\S)(?= )")

DOCUMENT = "struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>"
BLOCK_SCHEMA = (
    f"documents array<{DOCUMENT}>, pairs array<bigint>, holders array<bigint>, "
    "link_ends array<bigint>, link_pairs array<int>, link_counts array<int>"
)


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Encodings:
    """Token ids of numbered pieces under one tokenizer, one after the other."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = token_bytes
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, encoded: list[list[int]], pieces: list[bytes]) -> np.ndarray:
        """Append the ids of more pieces. Returns which pieces their tokens spell exactly."""
        flat = list(chain.from_iterable(encoded))
        spelled = b"".join(map(self.token_bytes.__getitem__, flat))
        exact = np.ones(len(pieces), bool)
        if spelled != b"".join(pieces):
            exact[:] = [b"".join(map(self.token_bytes.__getitem__, e)) == p for e, p in zip(encoded, pieces)]
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.ids, self.ends = np.concatenate([self.ids, np.array(flat, np.int32)]), np.concatenate([self.ends, ends])
        return exact

    def of_texts(self, pieces: np.ndarray, text_ends: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
        """One list of ids for each text, given the numbers of all texts' pieces; also the ids of all."""
        start, sizes = self.ends[pieces], self.ends[pieces + 1] - self.ends[pieces]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(start - total[:-1], sizes) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(pa.array(total[np.concatenate([[0], text_ends])], pa.int32()), pa.array(ids)), ids


class TwoTokenizers:
    """Both tokenizers' ids of texts. Pieces that come again are encoded once, within a bounded memory."""

    def __init__(self, byte_level: str, pieces: str):
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [b""] * self.first.get_vocab_size()
        byte_of = byte_level_bytes()
        for token, number in self.first.get_vocab(with_added_tokens=False).items():
            self.bytes_a[number] = bytes(byte_of[c] for c in token)
        self.bytes_b = [self._piece_bytes(k) for k in range(self.second.get_piece_size())]
        self.forget()

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        if self.second.is_byte(number):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.exact = np.zeros(0, bool)
        self.both = Encodings(self.bytes_a), Encodings(self.bytes_b)
        self.kept = 0

    def learn(self, pieces: list[str]) -> None:
        """Encode and number pieces, each of which begins with a space."""
        for first, last in slices(np.array([len(p) for p in pieces]), BLOCK_BYTES // 8):
            own = pieces[first:last]
            data = [p.encode() for p in own]
            a = [e.ids for e in self.first.encode_batch_fast(own, add_special_tokens=False)]
            # The second tokenizer puts a space before every text but the empty one.
            space = [self.second.piece_to_id("▁")]
            b = [ids or space for ids in self.second.encode([p[1:] for p in own], num_threads=1)]
            exact = self.both[0].add(a, data) & self.both[1].add(b, data)
            self.known.update(zip(own, range(len(self.exact), len(self.exact) + len(own))))
            self.exact = np.concatenate([self.exact, exact])
            self.kept += sum(map(len, data)) + 100 * len(own)

    def encode(self, texts: list[str | None]) -> list[tuple[pa.ListArray, np.ndarray]]:
        """For each tokenizer the ids of a space and each text, as lists and in one array.

        Texts are left without ids where one of the tokenizers spells something else.
        """
        if self.kept > MOST_KEPT_BYTES:
            self.forget()
        split = [pieces_of(t) if t else [] for t in texts]
        self.learn([p for p in set(chain.from_iterable(split)) if p not in self.known])
        sizes = np.array([len(p) for p in split])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        failed = np.zeros(len(texts), bool)
        failed[owner[~self.exact[numbers]]] = True
        sizes[failed] = 0
        return [side.of_texts(numbers[~failed[owner]], np.cumsum(sizes)) for side in self.both]


def pieces_of(text: str) -> list[str]:
    """A space and the text, cut where no token of either tokenizer crosses."""
    text = " " + text
    if SPACE_RUN.search(text) or text[-1] == " ":
        return CUT.split(text)
    return [" " + word for word in text[1:].split(" ")]


@lru_cache(maxsize=1)
def two_tokenizers(byte_level: str, pieces: str) -> TwoTokenizers:
    """The worker's tokenizers, kept between its tasks. A task has one core, so more threads would only cost."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TwoTokenizers(byte_level, pieces)


@lru_cache(maxsize=1)
def _numbers(size: int) -> pa.Array:
    """The decimal numbers below `size`, each followed by a comma, then by a bar, then by a semicolon."""
    return pa.array([f"{k}{mark}" for mark in ",|;" for k in range(size)])


def token_ends(ids: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """One row per token: its document's number, the byte where it ends there, its number `name`."""
    flat, parent = ids.flatten(), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.take(sizes, flat))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), ids.offsets)
    return pa.table({
        "doc": parent, "end": pc.subtract(total, pc.take(before, parent)), name: pa.array(np.arange(len(flat)))})


def align(first: pa.ListArray, second: pa.ListArray, sizes: tuple[pa.Array, pa.Array]) -> pa.Table:
    """The links of all documents in text order: doc, a and b (token numbers), and what ends there.

    ends_a and ends_b tell whether the token of that side ends where the link does; where both do,
    a group ends. Both sides of a document must cover the same bytes.
    """
    keys = ["doc", "end"]
    joined = token_ends(first, sizes[0], "a").join(
        token_ends(second, sizes[1], "b"), keys, join_type="full outer", use_threads=False).combine_chunks()
    doc, end = joined["doc"].to_numpy(), joined["end"].to_numpy()
    joined = joined.take(pa.array(np.lexsort((end, doc))))
    return pa.table({
        "doc": joined["doc"], "a": pc.fill_null_backward(joined["a"]), "b": pc.fill_null_backward(joined["b"]),
        "ends_a": pc.is_valid(joined["a"]), "ends_b": pc.is_valid(joined["b"])})


def group_digests(links: pa.Table, ids: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as a1,a2|b1;a3|b2,b3. `ends`: tokens of all documents up to each."""
    ends_a, ends_b = (links[c].to_numpy() for c in ("ends_a", "ends_b"))
    both = ends_a & ends_b
    group = np.cumsum(both) - both
    group_a, group_b = group[ends_a], group[ends_b]
    text_index = np.empty(len(group_a) + len(group_b), np.int64)
    size = max(max((int(x.max()) for x in ids if len(x)), default=0) + 1, 1 << 16)
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    text_index[np.arange(len(group_a)) + np.searchsorted(group_b, group_a, "left")] = ids[0] + size * last_a
    text_index[np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")] = ids[1] + 2 * size * last_b
    written = _numbers(size).take(pa.array(text_index))
    at = np.frombuffer(written.buffers()[1], np.int32)[: len(written) + 1] if len(written) else np.zeros(1, np.int32)
    data, at = memoryview(written.buffers()[2] or b""), at[np.concatenate([[0], ends])].tolist()
    return [sha256(data[low : high - 1]).hexdigest() if high > low else "" for low, high in zip(at, at[1:])]


def align_block(
    doc_ids: pa.Array, encoded: list[tuple[pa.ListArray, np.ndarray]], sizes: tuple[pa.Array, pa.Array]
) -> pa.RecordBatch:
    """One row with the documents' own results, and their links for the corpus-wide counts."""
    (first, ids_a), (second, ids_b) = encoded
    links, n = align(first, second, sizes), len(doc_ids)
    doc = links["doc"].to_numpy()
    n_a, n_b = (np.diff(x.offsets.to_numpy()) for x in (first, second))
    groups = np.bincount(doc[(links["ends_a"].to_numpy() & links["ends_b"].to_numpy())], minlength=n)
    pair = (ids_a[links["a"].to_numpy()].astype(np.int64) << 32) | ids_b[links["b"].to_numpy()]
    own = pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    held = own.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    own = own.sort_by([("doc", "ascending"), ("pair", "ascending")])
    pairs = held["pair"].to_numpy()
    documents = pa.StructArray.from_arrays([
        doc_ids, *(pa.array(x.astype(np.int64)) for x in (n_a, n_b, groups, np.bincount(doc, minlength=n))),
        pa.array(group_digests(links, (ids_a, ids_b), np.cumsum(n_a + n_b)), pa.string()),
    ], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    columns = {
        "documents": documents, "pairs": pa.array(pairs), "holders": held["count_all"].combine_chunks(),
        "link_ends": pa.array(np.searchsorted(own["doc"].to_numpy(), np.arange(n), "right")),
        "link_pairs": pa.array(np.searchsorted(pairs, own["pair"].to_numpy()).astype(np.int32)),
        "link_counts": pa.array(own["count_all"].to_numpy().astype(np.int32)),
    }
    whole = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(list(whole.values()), names=list(whole))


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the byte-level tokenizer A and the SentencePiece model B cut every whole text.

    Returns per row: doc_id, n_a and n_b (tokens), n_groups (stretches between common token ends),
    n_links (overlapping token pairs), n_best (links whose pair of ids stands in the most documents of
    all pairs of its A id, ties included), count_sum (over links, the number of documents with such a
    link) and groups_sha256. Null and empty texts, and texts that a tokenizer doesn't spell exactly,
    have no tokens: zeros and an empty string. Rows count as documents of their own, whatever their ids.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = two_tokenizers(byte_level, pieces)
        sizes = tuple(pa.array([len(b) for b in x], pa.int64()) for x in (both.bytes_a, both.bytes_b))
        for batch in batches:
            texts = batch.column(1)
            for first, last in slices(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), BLOCK_BYTES):
                yield align_block(batch.column(0)[first:last], both.encode(texts[first:last].to_pylist()), sizes)

    cut = stored(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id()), "alignments")
    a_id = F.shiftright("pair", 32)
    counts = (
        cut.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
        .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("count"))
        .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(a_id)))
    )
    looked_up = (
        cut.select("block", F.posexplode("pairs").alias("at", "pair")).join(stored(counts, "link-counts"), "pair")
        .groupBy("block").agg(F.collect_list(F.struct("at", "count", "best")).alias("known"))
        .select(F.col("block").alias("of"), *[F.col(f"known.{c}").alias(c) for c in ("at", "count", "best")])
    )

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, ends, link_pairs, link_counts, at, count, best = (batch.column(k)[row].values for k in range(7))
                order = np.argsort(at.to_numpy()) if at is not None else []
                out = [own.field(k) for k in range(own.type.num_fields)]
                for value in (best, count):
                    known = np.zeros(0, np.int64) if value is None else value.to_numpy(zero_copy_only=False).astype(np.int64)[order]
                    total = np.concatenate([[0], np.cumsum(known[link_pairs.to_numpy()] * link_counts.to_numpy())])
                    out.append(pa.array(np.diff(total[ends.to_numpy()], prepend=0).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    out, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"])

    return (
        cut.join(looked_up, F.col("block") == F.col("of"), "left")
        .select("documents", "link_ends", "link_pairs", "link_counts", "at", "count", "best")
        .mapInArrow(totals, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                            "groups_sha256 string, n_best bigint, count_sum bigint")
    )

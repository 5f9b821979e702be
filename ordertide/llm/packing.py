"""Packing of tokenized texts into sequences of fixed length.

Only the histogram of lengths is planned centrally; it has one entry per possible length,
whatever the number of texts. A linear program over configurations (sets of lengths that fit a
sequence) says how often to use each: its weights are found by multiplicative updates, its
configurations by a knapsack program. The solution is rounded to whole sequences with the exact
lengths at hand, and the space left in each is filled by the largest pieces that still fit.
The texts themselves get their places on the executors, by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.tokens import pack_ids, piece_encoder
from ordertide.session import new_work_dir

END_ID = 1
SPREAD = 64
STEPS = 128
#: How much of the program's solution is rounded; the other pieces are free to fill what it leaves.
SHARES = (1.0, 0.5, 0.1, 0.0)


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Texts as ids closed by end_id, cut into pieces of at most `capacity` ids.

    Returns doc_id, piece, start, length and ids_crc32 (of little-endian 32-bit ids). The
    tokenizer must drop white space and ignore case. A null text is empty: it has its end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = piece_encoder(tokenizer, pack_ids, False), pack_ids([end_id]), 4 * capacity
        for batch in batches:
            out = []
            for doc, parts in zip(batch.column(0).to_pylist(), encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                ids = b"".join(parts) + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    out.append((doc, at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def solve_configurations(counts: np.ndarray, rounds: int = 3000, rate: float = 0.3) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, to cover counts[k] items of size k.

    The capacity is len(counts) - 1. Each round finds the configuration of greatest weight,
    uses it as often as its scarcest size allows, and lowers the weights of what it covers.
    """
    capacity, sizes = len(counts) - 1, np.flatnonzero(counts)
    if not len(sizes):
        return []
    need, covered, used = counts[sizes].astype(float), np.zeros(len(sizes)), {}
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for _ in range(rounds):
        worth = np.exp(-rate * (covered - covered.min())) / need
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes[0]), capacity + 1):
            values = best[room - sizes[: fits[room]]] + worth[: fits[room]]
            choice[room] = k = int(values.argmax())
            best[room] = values[k]
        taken, room = np.zeros(len(sizes), int), capacity
        while choice[room] >= 0:
            taken[choice[room]] += 1
            room -= sizes[choice[room]]
        times = (need[taken > 0] / taken[taken > 0]).min()
        covered += taken * times / need
        used[taken.tobytes()] = used.get(taken.tobytes(), 0.0) + times
    scale = max(1.0, float(np.median(covered)))
    out = []
    for key, times in used.items():
        taken = np.zeros(capacity + 1, int)
        taken[sizes] = np.frombuffer(key, int)
        out.append((taken, times / scale))
    return out


def plan_sequences(histogram: dict[int, int], capacity: int = 4096, steps: int = STEPS) -> list[tuple[dict[int, int], int]]:
    """Contents (length: pieces) and number of sequences that hold all pieces of a histogram.

    The program works on lengths rounded up to `steps` sizes. Its solution is rounded with each of
    SHARES, and the shortest plan is taken. Every entry of the plan uses up a length or a
    configuration, so the plan's size doesn't depend on the number of pieces.
    """
    pieces = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        pieces[length] = n
    width = -(-capacity // steps)
    sizes = -(-np.arange(capacity + 1) // width)
    coarse = np.bincount(sizes, pieces, capacity // width + 1).astype(np.int64)
    configurations = solve_configurations(coarse)
    configurations.sort(key=lambda c: -np.flatnonzero(c[0])[-1])
    plans = (round_solution([(c, n * share) for c, n in configurations], pieces, width) for share in SHARES)
    return min(plans, key=lambda plan: sum(copies for _, copies in plan))


def round_solution(
    configurations: list[tuple[np.ndarray, float]], pieces: np.ndarray, width: int
) -> list[tuple[dict[int, int], int]]:
    """Whole sequences after the configurations, then of the largest pieces that fit, until none is left."""
    left, capacity = pieces.copy(), len(pieces) - 1
    sizes = -(-np.arange(capacity + 1) // width)
    plan, owed = [], 0.0

    def largest(low: int, high: int, taken: dict[int, int]) -> int:
        """The largest length within [low, high] that has a piece left for every copy so far."""
        for length in np.flatnonzero(left[low : high + 1])[::-1] + low:
            if left[length] > taken.get(int(length), 0):
                return int(length)
        return 0

    def fill(sizes_wanted: list[int], copies: int) -> int:
        """Plan up to `copies` sequences of one content; returns how many."""
        taken, free = {}, capacity
        for size in sizes_wanted:
            if length := largest((size - 1) * width + 1, min(size * width, free), taken):
                taken[length] = taken.get(length, 0) + 1
                free -= length
        while length := largest(1, free, taken):
            taken[length] = taken.get(length, 0) + 1
            free -= length
        if not taken:
            return 0
        copies = min([copies, *(int(left[k]) // n for k, n in taken.items())])
        for k, n in taken.items():
            left[k] -= n * copies
        plan.append((taken, copies))
        return copies

    for taken, times in configurations:
        owed += times
        copies, wanted = int(owed), np.repeat(np.arange(len(taken)), taken)[::-1].tolist()
        owed -= copies
        while copies and coarse_left(left, sizes, wanted):
            copies -= fill(wanted, copies)
    while fill([], int(left.sum())):
        pass
    return plan


def coarse_left(left: np.ndarray, sizes: np.ndarray, wanted: list[int]) -> bool:
    """Whether a configuration's pieces are all still there."""
    need = np.bincount(wanted, minlength=sizes[-1] + 1)
    return bool((np.bincount(sizes, left, len(need))[: len(need)] >= need).all())


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to pieces, which must be a stored table (it is read twice).

    Equal lengths are numbered in SPREAD groups each, so a length that most pieces share is
    numbered by many tasks.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SPREAD))
    pieces = pieces.withColumn("group", group)
    counts = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    segments, sequence, before = {}, 0, {}
    for content, copies in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in sorted(content.items(), reverse=True):
            segments.setdefault(length, []).append((before.get(length, 0), n, sequence, offset))
            before[length] = before.get(length, 0) + n * copies
            offset += n * length
        sequence += copies
    places = pieces.sparkSession.sparkContext.broadcast({k: np.array(v).T for k, v in segments.items()})
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    numbered = pieces.join(counts.select("length", "group", before.alias("before")), ["length", "group"]).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                first, n, start, base = places.value[int(size)]
                k = np.searchsorted(first, rank[own], "right") - 1
                at = rank[own] - first[k]
                sequence[own], offset[own] = start[k] + at // n[k], base[k] + at % n[k] * size
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    return numbered.select(*names, "rank").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Every text's pieces (see tokenized_pieces) with their places in as few sequences as found.

    Only texts longer than a sequence are cut. An empty table gives an empty table.
    """
    path = new_work_dir(documents.sparkSession, "pieces")
    tokenized_pieces(documents, tokenizer, capacity).write.parquet(path)
    return place_pieces(documents.sparkSession.read.parquet(path), capacity)

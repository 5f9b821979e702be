"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts without a toxic label aren't taken for clean: the classifier minimises the non-negative
positive-unlabelled risk, which subtracts the share of toxic texts (the class prior) from what
the unlabelled texts seem to cost as negatives. Features are the presence of short letter
sequences, so endings and unseen compounds of a word still count. Training sees bounded samples;
scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.tokens import forget_encoders
from ordertide.llm.words import slices

BUCKETS = 22
GRAM = 5
LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = [*range(0x61, 0x7B), *range(0x80, 0x100)]
LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
#: Most texts of each kind that are trained on, and most features kept.
MOST_CONFIRMED, MOST_UNLABELLED, MOST_FEATURES = 3000, 6000, 1000


class Classifier(NamedTuple):
    feature: np.ndarray  # by bucket: the feature's number plus one, or 0
    weights: np.ndarray
    bias: float


def gram_buckets(buffer: np.ndarray) -> np.ndarray:
    """The bucket of the GRAM letters that start at each byte; other characters are blanks."""
    letters = LETTERS[buffer]
    packed = np.zeros(len(letters) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        packed |= letters[k : k + len(packed)].astype(np.uint64) << np.uint64(8 * k)
    packed *= np.uint64(0x9E3779B97F4A7C15)
    return (packed >> np.uint64(64 - BUCKETS)).astype(np.uint32)


def grams_of(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of the texts: first and last text, bucket at each byte, end of each text."""
    gap = b" " * GRAM
    for first, last in slices(np.array([len(t) for t in texts])):
        ends = np.cumsum([len(t) + GRAM for t in texts[first:last]])
        yield first, last, gram_buckets(np.frombuffer(gap.join([b"", *texts[first:last], b""]), np.uint8)), ends


def text_features(rows: DataFrame) -> DataFrame:
    """(confirmed boolean, text) to (confirmed, the distinct buckets of the text)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            out = [np.unique(b) for first, last, buckets, ends in grams_of(texts) for b in np.split(buckets, ends)[: last - first]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in out], pa.binary())], names=["confirmed", "buckets"])

    return rows.select("confirmed", "text").mapInArrow(features, "confirmed boolean, buckets binary")


def minimise_risk(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier of least non-negative PU risk (by Adam).

    Where the estimated risk on negatives falls below zero, the step goes back up that part
    only, which keeps the classifier from fitting single unlabelled texts.
    """
    sigmoid = lambda z: 0.5 * (1 + np.tanh(z / 2))
    size = confirmed.shape[1]
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        own = weights[:-1].astype(confirmed.dtype)
        p, u = confirmed @ own + weights[-1], unlabelled @ own + weights[-1]
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        on_u, on_p = sigmoid(u) / len(u), -prior * sigmoid(p) / len(p)
        if negative < 0:
            on_u, on_p = -on_u, -on_p
        else:
            on_p = on_p - prior * sigmoid(-p) / len(p)
        slope = np.append(confirmed.T @ on_p.astype(confirmed.dtype) + unlabelled.T @ on_u.astype(confirmed.dtype), on_p.sum() + on_u.sum())
        slope[:-1] += 1e-4 * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(rows: DataFrame, prior: float) -> Classifier:
    """A classifier from rows (confirmed boolean, text); rows not confirmed are unlabelled.

    The rows must be a bounded sample. Without any confirmed text, every score is the prior.
    """
    samples = text_features(rows).collect()
    texts = {kind: [np.frombuffer(r.buckets, np.uint32) for r in samples if bool(r.confirmed) == kind] for kind in (True, False)}
    prior = min(max(prior, 1e-3), 0.5)
    table = np.zeros(1 << BUCKETS, np.uint16)
    if not texts[True] or not texts[False]:
        return Classifier(table, np.zeros(0), float(np.log(prior / (1 - prior))))
    # Only sequences of confirmed texts can be typical of them.
    seen = np.unique(np.concatenate(texts[True]))

    def share_of(kind: bool) -> np.ndarray:
        count = np.zeros(len(seen), np.int64)
        for buckets in texts[kind]:
            at = np.searchsorted(seen, buckets)
            at[at == len(seen)] = 0
            count[at[seen[at] == buckets]] += 1
        return count / len(texts[kind])

    share = {kind: share_of(kind) for kind in texts}
    spread = np.sqrt((share[False] + 1 / len(texts[False])) * (1 / len(texts[True]) + 1 / len(texts[False])))
    lift = (share[True] - share[False]) / spread
    chosen = np.argsort(-lift, kind="stable")[:MOST_FEATURES]
    chosen = seen[chosen[lift[chosen] > 4]]
    table[chosen] = np.arange(1, len(chosen) + 1)

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen) + 1), np.float32)
        for row, buckets in zip(out, texts):
            row[table[buckets]] = 1
        return out[:, 1:]

    return Classifier(table, *minimise_risk(matrix(texts[True]), matrix(texts[False]), prior))


def score(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """The documents' columns with `score` (0 to 1; higher is likelier toxic) of the whole text.

    Null texts are scored as empty ones. A column named score is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_encoders()
        model = shared.value
        for texts in batches:
            data, out = [(t or "").encode() for t in texts], np.empty(len(texts))
            for first, last, buckets, ends in grams_of(data):
                feature = model.feature[buckets]
                at = np.flatnonzero(feature)
                pairs = np.unique(np.searchsorted(ends, at, "right") * (len(model.weights) + 1) + feature[at] - 1)
                text, column = np.divmod(pairs, len(model.weights) + 1)
                total = np.bincount(text, model.weights[column], last - first)[: last - first] + model.bias
                out[first:last] = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pd.Series(out)

    return documents.withColumn("score", of_text("text"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for evaluation: a fifth of all, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from labelled documents that aren't held out.

    Up to MOST_CONFIRMED toxic ones are the confirmed texts. Up to MOST_UNLABELLED of all, with
    their labels hidden, are the unlabelled ones. The prior is the toxic share of the labels.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    by_chance = F.xxhash64("doc_id", F.lit("sample"))
    chosen = (
        known.where("toxic = 1").orderBy(by_chance).limit(MOST_CONFIRMED).select("doc_id", F.lit(True).alias("confirmed"))
        .unionByName(known.orderBy(by_chance).limit(MOST_UNLABELLED).select("doc_id", F.lit(False).alias("confirmed")))
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return train(rows, counts.toxic / max(counts.n, 1))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 if the score is 0.5 or more) of every document."""
    return score(documents.select("doc_id", "text"), train_on_labels(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

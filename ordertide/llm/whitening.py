"""Whitened embeddings from exact integer cross-products.

Entries become integers. Within a block of vectors each dimension is shifted to start at zero, and the
bits of equal weight of all vectors are packed into words, one bit plane after the other. The sum of
products of two dimensions is then a weighted count of the bits that two planes share: AND, count,
shift. These sums are exact, so Spark can add them up in any order, and the covariance is centred in
integers before its eigenvectors are taken. What reaches Spark's driver depends on the number of
dimensions, never on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 64
#: Entries beyond this many units count as this many, so that every sum stays exact.
LARGEST = 1 << 40
BLOCK_ROWS = 8192


class Whitening(NamedTuple):
    """Vector count, integer sums per dimension, one column per component, and each one's share of variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    spread: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector is there, and all its entries are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def integer_entries(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """floor(SCALE * entry), one row per vector. A constant added to all entries would cancel out when centred."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dimensions)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of non-negative values (rows x dimensions), packed across rows into 64-bit words.

    Returns the planes that hold any bit, and the dimension and bit number of each.
    """
    planes, dimension, bit = [], [], []
    for b in range(int(values.max(initial=0)).bit_length()):
        bits = np.packbits(((values >> b) & 1).astype(np.uint8), axis=0)
        filled = np.flatnonzero(bits.any(axis=0))
        planes.append(bits.T[filled])
        dimension += filled.tolist()
        bit += [b] * len(filled)
    if not planes:
        return np.zeros((0, 1), np.uint64), np.zeros(0, int), np.zeros(0, int)
    packed = np.concatenate(planes)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    return np.ascontiguousarray(packed).view(np.uint64), np.array(dimension), np.array(bit)


def cross_products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums per dimension, and of products of every two dimensions, as Python integers."""
    n, dimensions = values.shape
    low = values.min(axis=0)
    shifted = values - low
    planes, dimension, bit = bit_planes(shifted)
    # A block's sums fit into 64 bits unless its entries are very far apart.
    kind = np.int64 if n << 2 * int(bit.max(initial=0)) + 2 < 1 << 63 else object
    products = np.zeros((dimensions, dimensions), kind)
    weights = np.array([1 << b for b in range(2 * int(bit.max(initial=0)) + 1)], kind)
    for k in range(len(planes)):
        shared = np.bitwise_count(planes[k] & planes[k:]).sum(axis=1, dtype=np.int64)
        term = shared.astype(kind) * weights[bit[k] + bit[k:]]
        np.add.at(products, (dimension[k], dimension[k:]), term)
        np.add.at(products, (dimension[k + 1 :], dimension[k]), term[1:])
    sums, low = shifted.sum(axis=0).astype(object), low.astype(object)
    return sums + n * low, products.astype(object) + np.outer(sums, low) + np.outer(low, sums) + n * np.outer(low, low)


def scatter(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """Count, sums and sums of products of all vectors (column `vector`), exactly."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        for batch in batches:
            values = integer_entries(batch.column(0), dimensions)
            for first in range(0, len(values), BLOCK_ROWS):
                own = cross_products(values[first : first + BLOCK_ROWS])
                sums, products = sums + own[0], products + own[1]
            n += len(values)
        if n:
            row, column = np.triu_indices(dimensions)
            totals = [n, *sums.tolist(), *products[row, column].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals, pa.decimal128(38, 0))], names=["at", "total"])

    rows = vectors.select("vector").mapInArrow(blocks, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total")).collect()
    totals = [int(r.total) for r in sorted(rows, key=lambda r: r["at"])] or [0] * (1 + dimensions + dimensions * (dimensions + 1) // 2)
    products = np.zeros((dimensions, dimensions), object)
    products[np.triu_indices(dimensions)] = totals[1 + dimensions :]
    return totals[0], totals[1 : 1 + dimensions], np.triu(products) + np.triu(products, 1).T


def fit(vectors: DataFrame, dimensions: int, components: int = 32) -> Whitening:
    """The whitening of all vectors: unit eigenvectors of their covariance by falling eigenvalue.

    Directions without variance, to double precision, have a spread of zero.
    """
    n, sums, products = scatter(vectors, dimensions)
    centred = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    covariance = np.array([[float(Fraction(int(v), max(n, 1) ** 2)) for v in row] for row in centred]).reshape(dimensions, dimensions)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    values = np.where(values > dimensions * np.finfo(float).eps * values.max(initial=0), values, 0)[:components]
    total = float(np.trace(covariance))
    return Whitening(n, sums, directions[:, :components], np.sqrt(values), values / total if total else values)


def _centred(vectors: pa.ListArray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """n * x - sum for every entry, exactly (64-bit integers where they fit), and the whitened vectors."""
    values = integer_entries(vectors, len(model.sums))
    reach = model.n * 2 * LARGEST if not len(values) else model.n * int(np.abs(values).max()) + max(map(abs, model.sums), default=0)
    kind = np.int64 if reach < 1 << 62 else object
    apart = values.astype(kind) * model.n - np.array(model.sums, kind)
    scale = np.divide(1.0, model.spread, out=np.full(len(model.spread), np.nan), where=model.spread > 0)
    return apart, (apart.astype(np.float64) / max(model.n, 1)) @ model.components * scale


def _squares(apart: np.ndarray) -> list[int]:
    """The exact sum of squares of each row."""
    largest = int(np.abs(apart).max(initial=0))
    if largest * largest * max(apart.shape[1], 1) >= 1 << 63:
        apart = apart.astype(object)
    return (apart * apart).sum(axis=1).tolist()


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' own covariance is from the identity: its largest difference."""
    used = np.flatnonzero(model.spread > 0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(used), len(used)))
        for batch in batches:
            whitened = _centred(batch.column(0), model)[1][:, used]
            products += whitened.T @ whitened
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(products.size, dtype=np.int32)), pa.array(products.ravel())], names=["at", "total"])

    rows = vectors.select("vector").mapInArrow(partial, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    products = np.zeros(len(used) ** 2)
    for r in rows:
        products[r["at"]] = r.total
    return float(np.abs(products.reshape(len(used), -1) / max(model.n, 1) - np.eye(len(used))).max(initial=0)) if len(used) else 0.0


def whiten(embeddings: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector on the leading components of all of them, scaled to unit variance.

    Returns one row per vector and component: vec_id, component (from 1, by falling variance), n (vectors),
    deviation (sum over dimensions of (n * x - sum of x) squared, exact), whitened, explained (the component's
    share of all variance) and identity_error (how far the whitened vectors' covariance is from the
    identity). Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those without the most frequent number of entries (the larger on a tie). Equal rows are rows of their
    own. On a component without variance, `whitened` is null. Fewer dimensions give fewer components.
    """
    vectors = embeddings.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    vectors = vectors.where(usable(F.col("vector")) & (F.size("vector") > 0))
    most = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = 0 if most is None else most["size"]
    vectors = vectors.where(F.size("vector") == dimensions)
    model = fit(vectors, dimensions, components)
    error = identity_error(vectors, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, whitened = _centred(batch.column(1), model)
            rows, width = whitened.shape
            deviation = pa.array(_squares(apart), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows), width))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * width, model.n)), deviation.take(each), pa.array(whitened.ravel(), from_pandas=True),
                pa.array(np.tile(model.explained, rows)), pa.array(np.full(rows * width, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(
        project, "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, "
                 "explained double, identity_error double")

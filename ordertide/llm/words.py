"""Word positions and word hashes of whole texts, computed with numpy over Arrow batches.

Texts are handled as UTF-8 bytes in slices of bounded size, so memory depends on the slice
(or the longest single text), not on the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

SLICE_BYTES = 2_000_000
GAP = b"\n" * 16

_BYTE_VALUE = np.random.default_rng(20_11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

ALNUM_BYTES = np.zeros(256, bool)
ALNUM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
NON_SPACE_BYTES = np.ones(256, bool)
NON_SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = False


class Words(NamedTuple):
    """Words in text order: index of their text, byte range within the joined buffer, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@lru_cache(maxsize=4)
def _powers(base: int, exponent: int) -> np.ndarray:
    """base ** 0 .. base ** (2 ** exponent - 1), modulo 2 ** 64."""
    out = np.full(1 << exponent, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def sequence_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range [start, end) of a uint64 array, by one running sum."""
    size = max(8, len(values).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=total[1:])
    mixed = (total[end] - total[start]) * _powers(_BASE_INVERSE, size)[start]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def words_of(buffer: np.ndarray, text_ends: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of texts joined in one buffer; the last byte must not be a word byte."""
    change = np.diff(word_bytes[buffer].view(np.int8), prepend=np.int8(0))
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    hashes, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + SLICE_BYTES // 2, "right")))
        low, high = start[first], end[last - 1]
        hashes[first:last] = sequence_hash(
            _BYTE_VALUE[buffer[low:high]], start[first:last] - low, end[first:last] - low
        )
        first = last
    return Words(np.searchsorted(text_ends, start, "right"), start, end, hashes)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts joined with a gap after each, as a byte array, and where each text's share ends."""
    ends = np.cumsum([len(t) + len(GAP) for t in texts], dtype=np.int64)
    return np.frombuffer(GAP.join([*texts, b""]), np.uint8), ends


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most `limit` bytes together, a longer row alone."""
    total, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(sizes):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
        yield first, last
        first = last

"""Chat formatting with loss masks aligned to tokens by character offsets.

A whole conversation is rendered as one text and encoded once. The turn spans known from
rendering are then matched with the tokens' offsets by binary search. Turns are set off by the
tokenizer's special token, which no token can cross, so a span always ends between tokens. The
same string inside a text is escaped, and unescaping gives the text back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm.words import slices

MARK = "<|endoftext|>"
ESCAPED = re.compile(r"\\([\\|])")


def escape(text: str) -> str:
    """The text without `<|`, the beginning of every control string."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and where the text of each turn starts and ends in it."""
    parts, starts, ends, size = [], [], [], 0
    for role, text in turns:
        head, body = MARK + escape(role) + MARK, escape(text)
        starts.append(size + len(head))
        ends.append(starts[-1] + len(body))
        parts += [head, body]
        size = ends[-1]
    return "".join([*parts, MARK]), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    parts = [unescape(p) for p in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def masked_text(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """The unescaped text under the masked tokens, each stretch of tokens by itself."""
    change = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    return "".join(unescape(formatted[a:b]) for a, b in zip(offsets[first, 0].tolist(), offsets[last, 1].tolist()))


def token_mask(token_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each token lies in one of the sorted spans, which end between tokens."""
    change = np.zeros(len(token_starts) + 1, np.int8)
    np.add.at(change, np.searchsorted(token_starts, starts), 1)
    np.add.at(change, np.searchsorted(token_starts, ends), -1)
    return np.cumsum(change)[:-1] > 0


def as_lists(rows: list[np.ndarray]) -> pa.ListArray:
    """One list for each array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


@lru_cache(maxsize=2)
def chat_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def format_conversations(conversations: DataFrame, tokenizer: str, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, ids, starts and ends (of each token) and loss.

    tokenizer: a byte-level file of the tokenizers library with MARK as a special token. loss
    says for each token whether it belongs to a text of `learn_role`. Rows are ordered by turn,
    then role and text; null texts and roles are empty. Repeated rows are turns of their own.
    A null conv_id is a conversation like any other. A conversation is one training example
    and is held in one task's memory.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = chat_tokenizer(tokenizer)
        for batch in batches:
            for first, last in slices(batch.column(1).to_numpy()):
                rendered = [[(t["role"], t["text"]) for t in turns] for turns in batch.column(2)[first:last].to_pylist()]
                formatted, ids, spans, masks = [], [], [], []
                for turns in rendered:
                    text, starts, ends = render(turns)
                    encoded = own.encode(text, add_special_tokens=False)
                    offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                    learnt = np.array([role == learn_role for role, _ in turns], bool)
                    formatted.append(text)
                    ids.append(np.array(encoded.ids, np.int32))
                    spans.append(offsets)
                    masks.append(token_mask(offsets[:, 0], np.array(starts)[learnt], np.array(ends)[learnt]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.array(formatted, pa.string()), as_lists(ids),
                    as_lists([s[:, 0] for s in spans]), as_lists([s[:, 1] for s in spans]), as_lists(masks),
                ], names=["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text"))))
    size = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t["text"]))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
    return grouped.select("conv_id", size.alias("size"), "turns").mapInArrow(
        encode, "conv_id bigint, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>")


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their text and masks.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (of all text under the mask) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out = []
            for k in range(batch.num_rows):
                text, starts, ends, loss = batch.column(1)[k].as_py(), *(
                    batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in (2, 3, 4))
                turns, learnt = read_turns(text), masked_text(text, np.stack([starts, ends], 1), loss)
                out.append((
                    batch.column(0)[k].as_py(), len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                    len(learnt), digest(learnt), len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 6, kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "starts", "ends", "loss").mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")

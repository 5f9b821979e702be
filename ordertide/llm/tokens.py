"""Token counts and token ids of whole texts, encoded in batches inside Arrow functions.

Texts are split where no token can cross, which also bounds the work on a long text. The same
piece occurs in many texts, so each worker encodes a piece once, in batches of about equal
bytes, and keeps what it needs of the result: a count, or the ids. What it keeps is bounded in bytes.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm.words import slices

#: Most bytes that remembered pieces take, and about how many each takes beside its text.
MOST_KEPT, PIECE_COST = 80_000_000, 170
BATCH_BYTES = 250_000

#: For byte-level vocabularies: a space belongs to the word after it, other white space is apart.
WITH_SPACES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Control characters that not every regular-expression library takes for white space.
UNSURE_SPACE = re.compile("[\x1c-\x1f]")
#: Marks that can join with the ASCII letter before them into one character.
JOINING_MARK = re.compile("[̀-ͯ]|<\\|")
#: A word and the marks after it, which never share a token.
CLOSED_WORD = re.compile(r"(?s)(.*[0-9A-Za-zß-öø-ÿ])([.,;:!?#$%&*]+)")
#: Words of these letters may go straight to the vocabulary, see letter_spelling.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(ord("ß"), ord("ö") + 1), *range(ord("ø"), ord("ÿ") + 1)]))
PLAIN_WORD = re.compile(f"[{LETTERS}]+")


def count_ids(ids: list[int]) -> int:
    return len(ids)


def pack_ids(ids: list[int]) -> bytes:
    """The ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def letter_spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What the tokenizer makes of each of LETTERS before it looks at its vocabulary.

    None if it doesn't keep words of them whole, or if an added token is such a word.
    """

    def spell(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    spelled = ["".join(spell(letter)) for letter in LETTERS]
    added = [t.content.strip().lower() for t in tokenizer.get_added_tokens_decoder().values()]
    if spell(LETTERS) != ["".join(spelled)] or any(map(PLAIN_WORD.fullmatch, added)):
        return None
    return dict(zip(map(ord, LETTERS), spelled))


class PieceEncoder:
    """Encodes texts piece by piece and remembers `keep(ids)` of pieces of up to MOST_KEPT bytes.

    When the pieces in use reach half of that, they become the older ones, and the older ones that
    weren't used in the meantime are forgotten.

    spaces: whether the vocabulary has tokens for white space. If not, it also ignores case.
    """

    def __init__(self, path: str, keep: Callable, spaces: bool):
        self.tokenizer, self.keep, self.spaces, self.known = Tokenizer.from_file(path), keep, spaces, {}
        self.older, self.kept = {}, 0
        self.vocabulary, self.spelling = self.tokenizer.model, letter_spelling(self.tokenizer)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(
            re.escape(t.content) for t in sorted(added, key=lambda t: -len(t.content))) or "(?!)")
        self.special_alone = not any(t.lstrip or t.rstrip or t.single_word for t in added)

    def pieces(self, text: str) -> list[str]:
        if UNSURE_SPACE.search(text):
            return [text]
        if self.spaces:
            if not self.special.search(text):
                return WITH_SPACES.findall(text)
            return self.around_special(text) if self.special_alone else [text]
        if JOINING_MARK.search(text):
            return text.split()
        return text.lower().split() if text.isascii() else text.encode().lower().decode().split()

    def around_special(self, text: str) -> list[str]:
        """Special strings, and the pieces between them: white space before one ends a segment."""
        out, at = [], 0
        for match in self.special.finditer(text):
            out += [*WITH_SPACES.findall(text[at : match.start()]), match.group()]
            at = match.end()
        return out + WITH_SPACES.findall(text[at:])

    def learn(self, pieces: set[str]) -> None:
        """Remember pieces: older ones as they were, others after encoding them."""
        again = pieces & self.older.keys()
        pieces = pieces - again
        closed = {p: m.groups() for p in pieces if (m := CLOSED_WORD.fullmatch(p))}
        todo = set(chain(pieces.difference(closed), *closed.values())).difference(self.known)
        again |= todo & self.older.keys()
        todo = list(todo - again)
        self.known.update(zip(again, map(self.older.pop, again)))
        plain = [p for p in todo if PLAIN_WORD.fullmatch(p)] if self.spelling else []
        for p in plain:
            self.known[p] = self.keep([t.id for t in self.vocabulary.tokenize(p.translate(self.spelling))])
        others = list(set(todo).difference(plain))
        for first, last in slices(np.array([len(p) for p in others]), BATCH_BYTES):
            encoded = self.tokenizer.encode_batch_fast(others[first:last], add_special_tokens=False)
            self.known.update(zip(others[first:last], (self.keep(e.ids) for e in encoded)))
        self.known.update((p, self.known[word] + self.known[marks]) for p, (word, marks) in closed.items())
        new = [*again, *todo, *closed]
        self.kept += sum(map(len, new)) + PIECE_COST * len(new)

    def encode(self, texts: list[str]) -> Iterator[list]:
        """What is kept of the pieces of each text, in order."""
        for first, last in slices(np.array([len(t) for t in texts])):
            split = [self.pieces(t) for t in texts[first:last]]
            if self.kept > MOST_KEPT // 2:
                self.older, self.known, self.kept = self.known, {}, 0
            if missing := set(chain.from_iterable(split)).difference(self.known):
                self.learn(missing)
            for pieces in split:
                yield list(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def piece_encoder(path: str, keep: Callable, spaces: bool) -> PieceEncoder:
    """The worker's encoder, kept between its tasks. A task has one core, so more threads would only cost."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path, keep, spaces)


def forget_encoders() -> None:
    """Free what this worker keeps for encoding and return unused memory, for tasks that don't encode."""
    piece_encoder.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text under a byte-level tokenizer file of the tokenizers library.

    Returns doc_id, n_bytes (UTF-8), n_tokens (without begin or end tokens; special tokens
    spelled out in a text count as such) and over_limit. A null text counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, count_ids, True)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            counts = pa.array([sum(c) for c in encoder.encode(texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "text")
    counted = rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

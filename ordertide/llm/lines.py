"""Line-first text cleaning: judge each line, drop the bad ones, reject texts that lose too much.

A line fails if no sentence ends in it, or if it looks like a navigation bar, carries site
boilerplate, or is mostly symbols. A text is kept if enough of it is left. All of it runs as
built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SENTENCE_END = r"""[。！？।॥؟۔]|[.!?…]["'”’»)\]]*(?:\s|$)|[;:]\s*$"""
NAVIGATION = r"[|›·>][^|›·>]*[|›·>]"
BOILERPLATE = (
    r"(?i)\b(?:cookies?|javascript|privacy policy|terms of (?:use|service)|all rights reserved"
    r"|copyright|lorem ipsum|sign up|log ?in|subscribe|click here|read more|licen[sc]ed? under)\b"
)
#: A line fails if more than one of this many of its characters is a symbol.
SYMBOL_SHARE = 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def count_symbols(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))


def has_word(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0


def good_line(line: Column) -> Column:
    """Whether a line reads as prose."""
    return (
        line.rlike(SENTENCE_END)
        & ~line.rlike(NAVIGATION)
        & ~line.rlike(BOILERPLATE)
        & (count_symbols(line) * SYMBOL_SHARE <= F.char_length(line))
    )


def count_repeated_words(tokens: Column, window: int = 3) -> Column:
    """Words lying in a window of consecutive words that occurs twice or more in the text.

    Each window becomes one long: a hash with the window's position in its low bits. Sorted,
    equal windows are neighbours.
    """
    def packed(w: Column, bits: Column) -> Column:
        hashed = F.transform(
            w, lambda x, i: F.call_function("shiftleft", F.xxhash64(*[F.get(w, i + k) for k in range(window)]), bits)
            .bitwiseOR(i.cast("long"))
        )
        return F.sort_array(F.slice(hashed, F.lit(1), F.greatest(F.size(w) - (window - 1), F.lit(0))))

    def starts(s: Column, bits: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0, F.lit(False))

        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        repeated = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
        return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))

    def covered(p: Column) -> Column:
        reach = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w) + F.lit(2))).cast("int")
        return let(bits, lambda b: let(let(packed(w, b), lambda s: starts(s, b)), covered))

    return let(tokens, count)


def clean_lines(documents: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Add `clean_text` (the good lines) and `kept_share` (their share of the text's characters).

    A null or blank text has a null share. `kept` says whether the share is at least
    `least_kept`. Columns named like those added are replaced.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), has_word)
    size = lambda of: F.aggregate(of, F.lit(0).cast("long"), lambda n, line: n + F.char_length(line))
    judged = let(lines, lambda all_lines: let(F.filter(all_lines, good_line), lambda good: F.struct(
        F.array_join(good, "\n").alias("text"), (size(good) / F.nullif(size(all_lines), F.lit(0))).alias("share"),
    )))
    return (
        documents.withColumn("__judged", judged)
        .withColumn("clean_text", F.col("__judged.text")).withColumn("kept_share", F.col("__judged.share"))
        .withColumn("kept", F.coalesce(F.col("kept_share") >= least_kept, F.lit(False))).drop("__judged")
    )


def judge_documents(documents: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Basic counts of every whole text, and whether it is worth keeping.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in three-word windows that occur again), base_failed (fewer than
    `least_words` words, or over `most_repeated` percent repeated), kept (not failed, and
    `clean_lines` keeps it) and kept_share. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
        count_repeated_words(w).alias("n_repeat_words"),
    ))
    return (
        clean_lines(documents.select("doc_id", "text"))
        .select(
            "doc_id", counts.alias("counts"), count_symbols(text).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            "kept", "kept_share",
        )
        .withColumn("base_failed", F.expr(
            f"counts.n_words < {least_words} or 100 * counts.n_repeat_words > {most_repeated} * counts.n_words"))
        .select(
            "doc_id", "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words",
            "base_failed", (~F.col("base_failed") & F.col("kept")).alias("kept"), "kept_share",
        )
    )

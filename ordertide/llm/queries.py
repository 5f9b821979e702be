"""Jobs over a table folder, each (spark, root) -> DataFrame, with the settings used in production.

The tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import (
    alignment, chat, contamination, fingerprints, lines, mixing, packing, shards, substrings, tokens, toxicity, warc,
    whitening,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that aren't held out."""
    return toxicity.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that an earlier document, or place, has already."""
    return substrings.repeated_passages(table(spark, root, "documents")).drop("text_key", "row")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts."""
    return shards.shard_documents(table(spark, root, "documents"), 40)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    found = contamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.drop("item_ids")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), 4096)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training with loss on the assistant's texts, read back."""
    formatted = chat.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json"))
    return chat.summarize_formatted(formatted)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    return tokens.count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Basic counts of every document and whether its lines are worth keeping."""
    return lines.judge_documents(table(spark, root, "documents"))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """The history of page captures, read back from the WARC archives that the job writes."""
    return warc.archive_pages(table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return fingerprints.group_near_duplicates(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes of each of them."""

    def weights(sources: DataFrame) -> DataFrame:
        """5, 2 and 1 in turn, in the order of the sources' names."""
        return sources.withColumn("weight", F.get(F.array(*map(F.lit, (5, 2, 1))), (F.col("number") % 3).cast("int")))

    plan = mixing.plan_mix(table(spark, root, "documents"), weights)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 32 leading components of all of them, with unit variance."""
    whitened = whitening.whiten(table(spark, root, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer agree on every document."""
    return alignment.align_tokenizers(
        table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))

"""From raw documents to packed training sequences, in stages that each write their result.

Each stage takes (spark, docs, root), where root is the folder of the label and benchmark tables,
and returns documents again; the last returns their places in training sequences. A stage that
must tell rows apart numbers them in the column ROW, which later stages use again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import contamination, fingerprints, packing, substrings, toxicity
from ordertide.llm.queries import table, tokenizer_file
from ordertide.llm.scratch import bound_batches, stored

ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a stored number in ROW that no two rows share."""
    if ROW in docs.columns:
        return docs
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    bound_batches(spark)
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scored = toxicity.score(docs.withColumn("__doc", F.struct("*")), toxicity.train_on_labels(documents, labels))
    return scored.where("score < 0.5").select("__doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows are told apart by their own numbers, so others with the same or no doc_id stay.
    """
    bound_batches(spark)
    rows = _numbered(docs)
    groups = stored(fingerprints.group_near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")), "near-duplicates")
    groups = groups.select(F.col("doc_id").alias(ROW), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(place)[ROW].alias(ROW))
    others = stored(groups.select(ROW).join(first, ROW, "left_anti"), "near-copies")
    return rows.join(others, ROW, "left_anti").select(*rows.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has already; documents without any stay as they are."""
    bound_batches(spark)
    rows = _numbered(docs)
    passages = stored(substrings.repeated_passages(rows, row=ROW), "passages")
    cut = substrings.remove_passages(rows, passages, ROW)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*rows.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    bound_batches(spark)
    rows = _numbered(docs)
    found = contamination.find_contamination(rows.select(F.col(ROW).alias("doc_id"), "text"), table(spark, root, "benchmark"))
    others = stored(found.where("contaminated").select(F.col("doc_id").alias(ROW)), "contaminated")
    return rows.join(others, ROW, "left_anti").select(*rows.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its place in sequences of 4096 tokens."""
    bound_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in root."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "stage-" + name.replace(" ", "-"))
    return docs

"""Intermediate results in the shared folder, so that a lost executor never costs them, and batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.session import new_work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written once and read back."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def bound_batches(spark: SparkSession, size: int = 4_000_000) -> None:
    """Send texts to Python in batches of about `size` bytes, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))

"""Whole-set table snapshots with atomic replacement.

A rebuild writes every table of a set under a fresh version folder and only then adds a
marker `<root>/_published/version=<v>`; readers take the newest marker, so they see either
the previous set or the new one, never a mix. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot_set(spark: SparkSession, root: str, named_tables: dict[str, DataFrame]) -> str:
    """Write each table under a new version, then publish the version. Returns its id."""
    root = root.rstrip("/")
    version = uuid.uuid4().hex
    for name, df in named_tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/versions/{version}/{name}")
    marker = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_published/version={version}")
    return version


def latest_version(spark: SparkSession, root: str) -> str:
    """The published version id of a snapshot set."""
    markers = spark.read.schema("version string, published_at timestamp").option("recursiveFileLookup", "true")
    row = markers.json(f"{root.rstrip('/')}/_published").orderBy(F.col("published_at").desc()).first()
    if row is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return row["version"]


def read_snapshot_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the published version of a snapshot set."""
    version = latest_version(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{version}/{name}")

"""Session settings the jobs rely on, and the shared scratch folder.

Jobs run on a session the caller owns. They only set what their results depend on (UTC
as the session time zone, so hours and days are UTC) and read the shared checkpoint
folder from the session. A folder of our own is created only on a single machine whose
session names none; a cluster without a shared folder is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a new session: UTC, adaptive execution with skew-join splitting and
# runtime broadcast of small join sides, and a shuffle width sized for the cluster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Make hour and day boundaries UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (spark.checkpoint.dir).

    When a single-machine session names none, a private folder is created and registered.
    On a cluster such a folder would exist on one machine only, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ordertide-checkpoints-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"

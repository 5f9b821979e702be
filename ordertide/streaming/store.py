"""Keyed order tables on plain Parquet, written one committed micro-batch at a time.

Layout under the store root:

    base/<version>/<table>/                          starting state, or a compaction
    _base/version=<v>/                               marker: a base version is complete
    batches/<table>/run=<r>/batch=<b>/attempt=<a>/   one attempt's changes to a table
    _commits/base=<v>/run=<r>/batch=<b>/attempt=<a>/ marker: complete in every table; <v>: newest base by then
    _checkpoint/                                     the streaming query's checkpoint

Each attempt at a batch writes every table's changes under its own attempt folder and only
then writes its marker; a retried batch writes a new attempt, and readers take the latest
committed attempt of each batch. Readers take the newest base plus the batches that have
a marker and keep the latest row per key by stream position, so a batch shows up in all
tables at once or not at all, and results do not depend on how the stream was cut into
batches. `run` is the checkpoint's query id, so a fresh checkpoint never mixes with the
batches of an earlier run. `compact` folds committed batches into a new base version and
records the last folded batch of each run (a run commits its batches in order), so reads stay
proportional to the table, not to its history. Markers are filed under the base they follow; only
those of the newest base and the one before it (for batches committed during a compaction) are
ever listed, so a batch costs the same after ten others as after ten thousand. A `Snapshot` names one state of the store;
tables read from the same snapshot always show the same batches.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.merge import latest_by_key
from ordertide.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    ITEM_COLUMNS,
    ITEM_KEY,
    ORDER_COLUMNS,
    ORDER_KEY,
    POSITION_COLUMNS,
    RECORD_KEY,
    REJECT_COLUMNS,
)
from ordertide.session import use_utc
from ordertide.sources.tables import CUSTOMER_TYPES, ITEM_TYPES, ORDER_TYPES


@dataclass(frozen=True)
class TableSpec:
    """A stored table. `combine` says how batches merge: "latest" keeps the latest row
    per key by `order_by`; "sum" adds the `measures` per key (for metric deltas)."""

    keys: list[str]
    columns: list[str]
    order_by: list[str]
    ddl: str
    combine: str = "latest"
    measures: tuple[str, ...] = ()


def _ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in types.items())


REJECT_DDL = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary, reason string"

ORDER_TABLES = {
    "customers": TableSpec(CUSTOMER_KEY, CUSTOMER_COLUMNS, POSITION_COLUMNS, _ddl(CUSTOMER_TYPES)),
    "orders": TableSpec(ORDER_KEY, ORDER_COLUMNS, POSITION_COLUMNS, _ddl(ORDER_TYPES)),
    "order_items": TableSpec(ITEM_KEY, ITEM_COLUMNS, POSITION_COLUMNS, _ddl(ITEM_TYPES)),
    "rejects": TableSpec(RECORD_KEY, REJECT_COLUMNS, ["kafka_ts"], REJECT_DDL),
}

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("max_event_time", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
BASE_SCHEMA = "version string, created_at timestamp, parent string, max_event_time timestamp"


class BatchRef(NamedTuple):
    """One attempt at one micro-batch of one run (the checkpoint's query id)."""

    run: str
    batch: int
    attempt: str


def new_attempt(run: str, batch: int) -> BatchRef:
    return BatchRef(run, batch, uuid.uuid4().hex)


class Snapshot(NamedTuple):
    """One state of a store: a base version and the committed batches on top of it."""

    version: str | None
    folded: dict[str, int]
    batches: list[BatchRef]

    @property
    def committed(self) -> int:
        """How many batches this state contains; it rises with every commit."""
        return len({(ref.run, ref.batch) for ref in self.batches}) + sum(last + 1 for last in self.folded.values())


class BatchStore:
    """A folder of keyed tables whose changes arrive as committed micro-batches.

    Nothing in the folder is ever overwritten or deleted: every attempt at a batch writes
    its own folders, every marker is a new file, and readers choose among them.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables if tables is not None else ORDER_TABLES

    # Paths --------------------------------------------------------------------------

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def batch_path(self, name: str, ref: BatchRef) -> str:
        return f"{self.root}/batches/{name}/run={ref.run}/batch={ref.batch}/attempt={ref.attempt}"

    # Runs and commits ---------------------------------------------------------------

    def run_id(self) -> str:
        """The id of the streaming query that owns the checkpoint (stable over restarts)."""
        text = self.spark.read.text(f"{self.checkpoint}/metadata").first()
        if text is None:
            raise RuntimeError("the checkpoint has no metadata yet")
        return json.loads(text["value"])["id"]

    def _recent_bases(self) -> list[str]:
        base = self._newest_base()
        return [] if base is None else [v for v in (base["version"], base["parent"]) if v]

    def _markers(self, below: str = "") -> DataFrame | None:
        """Markers filed under the two newest bases; `below`: only those in this folder there."""
        found = []
        for version in self._recent_bases():
            try:
                path = f"{self.root}/_commits/base={version}"
                found.append(self.spark.read.schema(COMMIT_SCHEMA).option("basePath", path).json(path + below))
            except AnalysisException:
                continue
        return reduce(DataFrame.unionByName, found) if found else None

    def commits(self) -> DataFrame:
        """One row per batch committed since the compaction before the last (its latest committed attempt)."""
        markers = self._markers()
        if markers is None:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return latest_by_key(markers, ["run", "batch"], ["committed_at", "attempt"])

    def committed_attempt(self, run: str, batch: int) -> BatchRef | None:
        """The committed attempt at a batch, if there is one. Looks at this batch's markers only."""
        markers = self._markers(f"/run={run}/batch={batch}")
        row = None if markers is None else markers.orderBy(F.desc("committed_at"), F.desc("attempt")).first()
        if row is not None:
            return BatchRef(run, batch, row["attempt"])
        version = self._base_version()
        folded = {} if version is None else self._folded_batches(version)
        return BatchRef(run, batch, "folded") if folded.get(run, -1) >= batch else None

    def commit(self, ref: BatchRef, max_event_time=None) -> None:
        marker = self.spark.range(1).select(
            F.lit(ref.run).alias("run"),
            F.lit(ref.batch).cast("long").alias("batch"),
            F.lit(ref.attempt).alias("attempt"),
            F.lit(max_event_time).cast("timestamp").alias("max_event_time"),
            F.current_timestamp().alias("committed_at"),
        )
        path = f"{self.root}/_commits/base={self._base_version()}/run={ref.run}/batch={ref.batch}/attempt={ref.attempt}"
        marker.coalesce(1).write.mode("errorifexists").json(path)

    def snapshot(self) -> Snapshot:
        """The present state of the store. Only batches since the last compaction are listed."""
        version = self._base_version()
        folded = {} if version is None else self._folded_batches(version)
        recent = self.commits()
        for run, last in folded.items():
            recent = recent.where((F.col("run") != run) | (F.col("batch") > last))
        rows = recent.select("run", "batch", "attempt").collect()
        return Snapshot(version, folded, sorted(BatchRef(*row) for row in rows))

    # Base and compaction ------------------------------------------------------------

    def _newest_base(self):
        try:
            markers = self.spark.read.schema(BASE_SCHEMA).option("recursiveFileLookup", "true").json(
                f"{self.root}/_base"
            )
            return markers.orderBy(F.col("created_at").desc(), F.col("version").desc()).first()
        except AnalysisException:
            return None

    def _base_version(self) -> str | None:
        base = self._newest_base()
        return None if base is None else base["version"]

    def _folded_batches(self, version: str) -> dict[str, int]:
        """The last batch of each run that a base version contains."""
        folded = self.spark.read.parquet(f"{self.root}/base/{version}/_folded")
        return {r["run"]: r["last"] for r in folded.groupBy("run").agg(F.max("batch").alias("last")).collect()}

    def is_initialized(self) -> bool:
        return self._base_version() is not None

    def initialize(self, starting: dict[str, DataFrame]) -> None:
        """Write the starting tables once; later calls leave the store as it is."""
        if self.is_initialized():
            return
        self._publish_base(starting, folded={})

    def _publish_base(self, tables: dict[str, DataFrame], folded: dict[str, int]) -> None:
        version, parent, newest = uuid.uuid4().hex, self._base_version(), self.max_event_time()
        for name, spec in self.tables.items():
            df = tables.get(name)
            if df is None:
                df = self.empty(name)
            df.select(*spec.columns).write.mode("errorifexists").parquet(f"{self.root}/base/{version}/{name}")
        self.spark.createDataFrame(list(folded.items()), "run string, batch long").coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/base/{version}/_folded"
        )
        marker = self.spark.range(1).select(
            F.lit(version).alias("version"), F.current_timestamp().alias("created_at"),
            F.lit(parent).cast("string").alias("parent"), F.lit(newest).cast("timestamp").alias("max_event_time"))
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_base/version={version}")

    def compact(self) -> None:
        """Fold every committed batch into a new base version; nothing is deleted.

        Every table folds the batches of one snapshot, so a batch committed while compacting
        stays outside the new base and is applied on top of it.
        """
        at = self.snapshot()
        if not at.batches:
            return
        folded = at.folded | {ref.run: ref.batch for ref in at.batches}
        self._publish_base({name: self.table(name, at=at) for name in self.tables}, folded)

    # Reading ------------------------------------------------------------------------

    def empty(self, name: str) -> DataFrame:
        """A table without rows."""
        return self.spark.createDataFrame([], self.tables[name].ddl)

    def table(
        self, name: str, keys: DataFrame | None = None, at: Snapshot | None = None, where: Column | None = None
    ) -> DataFrame:
        """The state of one table: base plus committed batches, combined per key.

        keys: restrict to rows with these values of its columns (key columns of the table). The
        restriction is applied to every stored version before they are combined, so a small key
        set is a broadcast filter on the scans and the table itself is never shuffled.
        where: restrict to rows by columns that never change for a key, such as a record's arrival time.
        It reaches the scans of all stored versions, so files without such rows are skipped.
        at: the snapshot to read, the present one by default. Pass one to read several tables alike.
        """
        spec = self.tables[name]
        at = self.snapshot() if at is None else at
        reader = self.spark.read.schema(spec.ddl)
        base = reader.parquet(f"{self.root}/base/{at.version}/{name}") if at.version else self.empty(name)
        delta = reader.parquet(*[self.batch_path(name, ref) for ref in at.batches]) if at.batches else None
        if where is not None:
            base = base.where(where)
            delta = None if delta is None else delta.where(where)
        if keys is not None:
            base = base.join(keys, keys.columns, "left_semi")
            delta = None if delta is None else delta.join(keys, keys.columns, "left_semi")
        if delta is None:
            return base.select(*spec.columns)
        union = base.select(*spec.columns).unionByName(delta.select(*spec.columns))
        if spec.combine == "sum":
            return union.groupBy(*spec.keys).agg(*[F.sum(m).alias(m) for m in spec.measures]).select(*spec.columns)
        return latest_by_key(union, spec.keys, spec.order_by).select(*spec.columns)

    def max_event_time(self, before: BatchRef | None = None):
        """Greatest event time recorded by committed batches other than `before`'s batch."""
        commits, base = self.commits(), self._newest_base()
        if before is not None:
            commits = commits.where(~((F.col("run") == before.run) & (F.col("batch") == before.batch)))
        known = [commits.agg(F.max("max_event_time").alias("t")).first()["t"], base and base["max_event_time"]]
        return max((t for t in known if t is not None), default=None)


class BatchJob:
    """A foreachBatch body that applies each micro-batch to a store once, whatever is retried.

    Subclasses write their tables for one attempt in `write` and return the batch's newest time.
    compact_every: fold committed batches into a new base every n batches.
    """

    def __init__(self, store: BatchStore, compact_every: int | None = 50):
        self.store = store
        self.compact_every = compact_every

    def write(self, batch: DataFrame, ref: BatchRef):
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        run = self.store.run_id()
        if self.store.committed_attempt(run, batch_id) is None:
            ref = new_attempt(run, batch_id)
            self.store.commit(ref, self.write(batch, ref))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.store.compact()

    def save(self, name: str, changes: DataFrame, ref: BatchRef) -> None:
        """Write one table's changes of an attempt."""
        changes.select(*self.store.tables[name].columns).write.mode("errorifexists").parquet(self.store.batch_path(name, ref))

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Apply a message stream to the store; its checkpoint lives there too."""
        self.store.initialize({})
        writer = messages.writeStream.foreachBatch(self).option("checkpointLocation", self.store.checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

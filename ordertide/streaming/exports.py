"""Streams that export rows to a folder: flat order lines, and messages without redeliveries.

Both folders are batch stores, so each micro-batch's rows count once, also across retries and
restarts. Records may arrive in any order and come again. What a batch has to be compared with is
looked up by arrival time, so files of other times aren't read.

Flat lines are only ever added: records that are stored already are left out. A redelivery can be
noticed late, when the earlier copy is read after it. Then the batch withdraws the message that it
had kept, with a row of its own; in a stream read in order there are no such rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions import seconds_between
from ordertide.operators.parse import accepted_events, classify_messages, flatten_orders, one_per_record
from ordertide.operators.sequence import previous_row, time_bucket
from ordertide.schemas import ARRIVAL_ORDER, RECORD_KEY
from ordertide.streaming.store import BatchJob, BatchRef, BatchStore, TableSpec

LINES, SEEN, MESSAGES = "order_lines", "seen_records", "messages"
_LINE_TYPES = (
    "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, item_pos int, order_id string, created_at timestamp, "
    "currency string, status string, channel string, payment_method string, total_amount double, customer_id string, "
    "full_name string, email string, customer_country string, device string, segment string, age int, product_id string, "
    "product_name string, category string, quantity int, unit_price double, line_total double"
)
LINES_SPEC = TableSpec(
    [*RECORD_KEY, "item_pos"], [t.split()[0] for t in _LINE_TYPES.split(", ")], ["kafka_ts"], _LINE_TYPES)
_RECORD_TYPES = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp"
SEEN_SPEC = TableSpec(RECORD_KEY, [*RECORD_KEY, "kafka_ts", "digest"], ["kafka_ts"], _RECORD_TYPES + ", digest binary")
MESSAGES_SPEC = TableSpec(
    RECORD_KEY, [*RECORD_KEY, "kafka_ts", "value", "withdrawn"], ["withdrawn"], _RECORD_TYPES + ", value binary, withdrawn boolean")


def arrival_span(batch: DataFrame, margin: timedelta = timedelta(0)) -> tuple[Column, object]:
    """A condition on kafka_ts that holds around a batch's arrivals, and its latest arrival."""
    span = batch.agg(F.min("kafka_ts").alias("low"), F.max("kafka_ts").alias("high")).first()
    if span.high is None:
        return F.lit(False), None
    return F.col("kafka_ts").between(F.lit(span.low - margin), F.lit(span.high + margin)), span.high


class LineExport(BatchJob):
    """Adds the flat lines of records that the store doesn't have yet."""

    def write(self, batch: DataFrame, ref: BatchRef):
        near, newest = arrival_span(batch)
        stored = self.store.table(LINES, keys=batch.select(*RECORD_KEY).distinct(), where=near).select(*RECORD_KEY)
        new = one_per_record(accepted_events(classify_messages(batch))).join(stored, RECORD_KEY, "left_anti")
        self.save(LINES, flatten_orders(new), ref)
        return newest


class RedeliveryFilter(BatchJob):
    """Adds messages that repeat none of at most `window` before, and withdraws those found to do so."""

    def __init__(self, store: BatchStore, window: timedelta, compact_every: int | None = 50):
        super().__init__(store, compact_every)
        self.window = window

    def write(self, batch: DataFrame, ref: BatchRef):
        at = self.store.snapshot()
        near, newest = arrival_span(batch, self.window)
        known = self.store.table(SEEN, keys=batch.select(*RECORD_KEY).distinct(), at=at, where=near).select(*RECORD_KEY)
        new = one_per_record(batch.select(*RECORD_KEY, "kafka_ts", "value")).join(known, RECORD_KEY, "left_anti")
        new = new.withColumn("digest", F.unhex(F.sha2("value", 256))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.save(SEEN, new, ref)
            columns = [*RECORD_KEY, "kafka_ts", "digest"]
            earlier = self.store.table(SEEN, keys=new.select("digest").distinct(), at=at, where=near)
            copies = new.where("digest is not null").select(*columns, F.lit(True).alias("new")).unionByName(
                earlier.select(*columns, F.lit(False).alias("new")))
            compared = previous_row(copies, ["digest"], ARRIVAL_ORDER, ["kafka_ts"], time_bucket("kafka_ts"))
            gap = seconds_between(F.col("kafka_ts"), F.col("previous")["kafka_ts"])
            repeats = compared.where(gap <= self.window.total_seconds())
            added = new.join(repeats.where("new").select(*RECORD_KEY), RECORD_KEY, "left_anti").select(
                *RECORD_KEY, "kafka_ts", "value", F.lit(False).alias("withdrawn"))
            withdrawn = repeats.where("not new").select(
                *RECORD_KEY, "kafka_ts", F.lit(None).cast("binary").alias("value"), F.lit(True).alias("withdrawn"))
            kept = self.store.table(
                MESSAGES, keys=withdrawn.select(*RECORD_KEY), at=at, where=near).where("not withdrawn").select(*RECORD_KEY)
            self.save(MESSAGES, added.unionByName(withdrawn.join(kept, RECORD_KEY, "left_semi")), ref)
        finally:
            new.unpersist()
        return newest


def start_flat_lines_export(
    messages: DataFrame, store_root: str, trigger: dict | None = None, compact_every: int | None = 50
) -> StreamingQuery:
    """Keep the flat order lines of every accepted event under `store_root`; read with read_flat_lines."""
    return LineExport(BatchStore(messages.sparkSession, store_root, {LINES: LINES_SPEC}), compact_every).start(messages, trigger)


def read_flat_lines(spark: SparkSession, store_root: str) -> DataFrame:
    """The exported lines, each once."""
    return BatchStore(spark, store_root, {LINES: LINES_SPEC}).table(LINES)


def _message_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, {SEEN: SEEN_SPEC, MESSAGES: MESSAGES_SPEC})


def start_redelivery_filter(
    messages: DataFrame, store_root: str, window: timedelta = timedelta(hours=1), trigger: dict | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Keep the messages that aren't redelivered under `store_root`; read with read_without_redeliveries.

    A message is a redelivery if one with the same bytes arrived at most `window` before it. The
    window must stay the same over restarts.
    """
    return RedeliveryFilter(_message_store(messages.sparkSession, store_root), window, compact_every).start(messages, trigger)


def read_without_redeliveries(spark: SparkSession, store_root: str) -> DataFrame:
    """The messages that were added and not withdrawn."""
    return _message_store(spark, store_root).table(MESSAGES).where("not withdrawn").drop("withdrawn")

"""Alerts for orders that stay 'placed' for too long, raised while messages stream.

The store holds one narrow row per accepted event, which says whether the event starts a wait
and when that wait ended. A batch looks up the stored events of its own orders, decides their
waits again and writes the rows that are new or changed. The latest arrival seen so far is the clock
that open waits are measured by. When a batch moves it on, the waits that run out in between are
found by their starting time.

Alerts are rows of their own, written with the batch that makes them due. An event that is read
late can end a wait that was thought open; its batch then withdraws the alert.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions import seconds_between
from ordertide.operators.merge import latest_by_key
from ordertide.operators.parse import accepted_events, classify_messages
from ordertide.operators.versions import placed_waits
from ordertide.schemas import RECORD_KEY
from ordertide.streaming.store import BatchJob, BatchRef, BatchStore, TableSpec

EVENTS, ALERTS = "order_events", "alerts"
_KEYS = ["order_id", *RECORD_KEY]
_EVENT = [*_KEYS, "kafka_ts", "status", "customer_id", "total_amount"]
# decided_in counts the batches before the one that decided, so the newest decision is the greatest.
EVENTS_SPEC = TableSpec(
    _KEYS,
    [*_EVENT, "starts_wait", "ended_at", "decided_in"],
    ["decided_in"],
    "order_id string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, status string, customer_id string, "
    "total_amount double, starts_wait boolean, ended_at timestamp, decided_in bigint",
)
_ALERT = ["order_id", *RECORD_KEY, "kafka_ts", "customer_id", "total_amount"]
ALERTS_SPEC = TableSpec(
    _KEYS,
    [*_ALERT, "raised", "decided_in"],
    ["decided_in"],
    "order_id string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, customer_id string, "
    "total_amount double, raised boolean, decided_in bigint",
)


def unpaid_order_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, {EVENTS: EVENTS_SPEC, ALERTS: ALERTS_SPEC})


class UnpaidOrderWatch(BatchJob):
    """Decides waits and raises or withdraws alerts, batch by batch."""

    def __init__(self, store: BatchStore, longer_than: timedelta, compact_every: int | None = 50):
        super().__init__(store, compact_every)
        self.longer_than = longer_than

    def _due(self, starts: str, ended: str, clock) -> Column:
        """Whether an event starts a wait that, at the given time, has lasted too long."""
        waited = seconds_between(F.coalesce(ended, F.lit(clock).cast("timestamp")), F.col("kafka_ts"))
        return F.coalesce(F.col(starts) & (waited > self.longer_than.total_seconds()), F.lit(False))

    def _decide(self, arrived: DataFrame, at) -> DataFrame:
        """All events of the arrived events' orders, with the decision so far and the new one (starts, ends)."""
        undecided = arrived.select(*_EVENT, *[
            F.lit(None).cast(t).alias(c) for c, t in (("starts_wait", "boolean"), ("ended_at", "timestamp"), ("decided_in", "bigint"))])
        stored = self.store.table(EVENTS, keys=arrived.select("order_id").distinct(), at=at)
        # A record that arrives again is the stored one: rows without a decision sort last.
        known = latest_by_key(stored.unionByName(undecided), _KEYS, ["decided_in"])
        waits = placed_waits(known.select(*_EVENT)).select(*_KEYS, F.lit(True).alias("starts"), F.col("ended_at").alias("ends"))
        return known.join(waits, _KEYS, "left").withColumn("starts", F.coalesce("starts", F.lit(False)))

    def write(self, batch: DataFrame, ref: BatchRef):
        at, before = self.store.snapshot(), self.store.max_event_time()
        newest = batch.agg(F.max("kafka_ts").alias("t")).first()["t"]
        clock = max((t for t in (before, newest) if t is not None), default=None)
        number = F.lit(at.committed).cast("bigint").alias("decided_in")
        events = accepted_events(classify_messages(batch)).withColumn("customer_id", F.col("customer.customer_id"))
        arrived = events.select(*_EVENT).persist(StorageLevel.MEMORY_AND_DISK)
        decided = self._decide(arrived, at).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = ~F.col("starts").eqNullSafe(F.col("starts_wait")) | ~F.col("ends").eqNullSafe(F.col("ended_at"))
            self.save(EVENTS, decided.where(changed).select(
                *_EVENT, F.col("starts").alias("starts_wait"), F.col("ends").alias("ended_at"), number), ref)
            was, due = self._due("starts_wait", "ended_at", before), self._due("starts", "ends", clock)
            alerts = decided.where(was != due).select(*_ALERT, due.alias("raised"), number)
            if before is not None and clock > before:
                run_out = (F.col("kafka_ts") >= F.lit(before - self.longer_than)) & (F.col("kafka_ts") < F.lit(clock - self.longer_than))
                others = self.store.table(EVENTS, at=at, where=run_out).where("starts_wait and ended_at is null")
                others = others.join(arrived.select("order_id").distinct(), "order_id", "left_anti")
                alerts = alerts.unionByName(others.select(*_ALERT, F.lit(True).alias("raised"), number))
            self.save(ALERTS, alerts, ref)
        finally:
            decided.unpersist()
            arrived.unpersist()
        return newest


def start_unpaid_order_watch(
    messages: DataFrame, store_root: str, trigger: dict | None = None, compact_every: int | None = 50,
    longer_than: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Watch a message stream for orders that stay 'placed'; read with read_unpaid_order_alerts.

    longer_than: how long an order may wait without an alert. It must stay the same over restarts.
    """
    return UnpaidOrderWatch(unpaid_order_store(messages.sparkSession, store_root), longer_than, compact_every).start(messages, trigger)


def read_unpaid_order_alerts(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per alert that was raised and not withdrawn."""
    return unpaid_order_store(spark, store_root).table(ALERTS).where("raised").select(
        "order_id", F.col("kafka_ts").alias("placed_since"), "customer_id", "total_amount"
    )

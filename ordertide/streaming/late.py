"""Counting order events that arrive after the stream's watermark has passed their hour.

Spark's windowed aggregations silently drop such events; this job counts them instead.
As in Spark, the watermark a batch is judged by is the greatest event time seen in
earlier batches minus the allowed delay. Each batch writes its late counts per
event-time hour to the batch store and records its own greatest event time in its
commit marker, so a retried batch is judged by the same watermark and replaces its own
counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.parse import accepted_events, classify_messages, one_per_record
from ordertide.session import use_utc
from ordertide.streaming.store import BatchStore, TableSpec, new_attempt

LATE_COUNTS = "late_counts"
LATE_TABLES = {
    LATE_COUNTS: TableSpec(["hour", "batch_key"], ["hour", "batch_key", "late_events"], ["batch_key"],
                           "hour timestamp, batch_key string, late_events bigint"),
}


def late_event_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, LATE_TABLES)


class LateEventCounter:
    def __init__(self, store: BatchStore, delay: timedelta):
        self.store = store
        self.delay = delay
        self._run: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        if self._run is None:
            self._run = self.store.run_id()
        ref = new_attempt(self._run, batch_id)
        events = one_per_record(accepted_events(classify_messages(batch))).where(F.col("created_at").isNotNull())
        events = events.select("created_at").persist()
        try:
            seen = self.store.max_event_time(before=ref)
            hour = F.date_trunc("hour", "created_at")
            if seen is None:
                # The first batch has no watermark yet, so nothing in it is late.
                late = events.where(F.lit(False))
            else:
                watermark = F.lit(seen - self.delay).cast("timestamp")
                late = events.where(hour + F.expr("INTERVAL 1 HOUR") <= watermark)
            counts = late.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("late_events"))
            counts = counts.select("hour", F.lit(f"{ref.run}/{ref.batch}").alias("batch_key"), "late_events")
            counts.write.mode("errorifexists").parquet(self.store.batch_path(LATE_COUNTS, ref))
            newest = events.agg(F.max("created_at").alias("t")).first()["t"]
            self.store.commit(ref, newest)
        finally:
            events.unpersist()


def start_late_event_counts(
    messages: DataFrame, store_root: str, delay: timedelta = timedelta(minutes=10), trigger: dict | None = None
) -> StreamingQuery:
    """Count late events per event-time hour for a message stream, under `store_root`."""
    store = late_event_store(messages.sparkSession, store_root)
    store.initialize({})
    writer = messages.writeStream.foreachBatch(LateEventCounter(store, delay)).option(
        "checkpointLocation", store.checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_late_event_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Late events per event-time hour over all committed batches."""
    per_batch = late_event_store(spark, store_root).table(LATE_COUNTS)
    return per_batch.groupBy("hour").agg(F.sum("late_events").alias("late_events"))

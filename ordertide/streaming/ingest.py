"""The streaming order job: messages in, customers / orders / order lines kept current.

Each micro-batch is parsed once and persisted, split into rejects and accepted events,
reduced to the latest change per key within the batch, and written to the batch store
(customers, orders, order_items, rejects and a narrow arrivals table), followed by the
commit marker. The query's checkpoint lives inside the store, so a restart resumes after
the last batch Spark recorded; a batch that was cut short is simply run again and
overwrites its own partial output. No watermark or state store is needed: upserts by
stream position are idempotent and order-independent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.merge import dedupe_customers, dedupe_items, dedupe_orders
from ordertide.operators.metrics import with_iso_code
from ordertide.operators.parse import accepted_events, classify_messages, one_per_record, rejected_records
from ordertide.schemas import RECORD_KEY
from ordertide.session import use_utc
from ordertide.streaming.customer_metrics import CUSTOMER_METRICS, customer_states, starting_customer_values
from ordertide.streaming.increments import (
    CUSTOMER_ORDERS,
    INCREMENTS,
    batch_delta,
    metric_specs,
    metric_table,
    read_metric,
    starting_values,
)
from ordertide.streaming.store import ORDER_TABLES, BatchRef, BatchStore, TableSpec, new_attempt

# Narrow per-record log used for arrival statistics (one row per distinct record).
ARRIVALS = "arrivals"
ARRIVALS_SPEC = TableSpec(
    RECORD_KEY,
    ["kafka_partition", "kafka_offset", "kafka_ts", "rejected"],
    ["kafka_ts"],
    "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, rejected boolean",
)
INGEST_TABLES = {**ORDER_TABLES, ARRIVALS: ARRIVALS_SPEC}

TableHook = Callable[[str, int], None]
RefreshHook = Callable[[BatchStore, BatchRef], None]


def _recorded_metrics(spark: SparkSession, root: str) -> list[str]:
    try:
        return [r["name"] for r in spark.read.json(f"{root.rstrip('/')}/_live_metrics").collect()]
    except AnalysisException:
        return []


def order_store(spark: SparkSession, root: str, live_metrics: list[str] | None = None) -> BatchStore:
    """The batch store the ingest job writes under `root`.

    live_metrics: metrics kept by deltas (see `increments.INCREMENTS`); when None, the
    ones recorded when the store was created.
    """
    chosen = _recorded_metrics(spark, root) if live_metrics is None else list(live_metrics)
    by_customer = {metric_table(m): CUSTOMER_METRICS[m].spec for m in chosen if m in CUSTOMER_METRICS}
    return BatchStore(
        spark, root, {**INGEST_TABLES, **metric_specs(m for m in chosen if m in INCREMENTS), **by_customer})


def live_metrics_of(store: BatchStore) -> list[str]:
    return [m for m in INCREMENTS if metric_table(m) in store.tables]


def customer_metrics_of(store: BatchStore) -> list[str]:
    return [m for m in CUSTOMER_METRICS if metric_table(m) in store.tables]


def batch_changes(classified: DataFrame) -> dict[str, DataFrame]:
    """One micro-batch's changes to every stored table, latest per key within the batch."""
    accepted = accepted_events(classified)
    return {
        "customers": dedupe_customers(accepted),
        "orders": dedupe_orders(accepted),
        "order_items": dedupe_items(accepted),
        "rejects": one_per_record(rejected_records(classified)),
        ARRIVALS: classified.select(*RECORD_KEY, "kafka_ts", F.col("reason").isNotNull().alias("rejected")).distinct(),
    }


class OrderIngest:
    """The foreachBatch body of the order job, bound to one store.

    after_table_written: called after each table of a batch is written (before the
    commit); a failure raised there stops the query between table writes.
    refresh: called after each committed batch, e.g. to recompute dashboard metrics.
    """

    def __init__(
        self,
        store: BatchStore,
        after_table_written: TableHook | None = None,
        refresh: RefreshHook | None = None,
        compact_every: int | None = 50,
    ):
        self.store = store
        self.after_table_written = after_table_written
        self.refresh = refresh
        self.compact_every = compact_every
        self._run: str | None = None

    def run_id(self) -> str:
        if self._run is None:
            self._run = self.store.run_id()
        return self._run

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        # A batch that was committed before the job stopped only needs its refresh.
        ref = self.store.committed_attempt(self.run_id(), batch_id)
        if ref is None:
            ref = new_attempt(self.run_id(), batch_id)
            self._apply(batch, ref)
        if self.refresh is not None:
            self.refresh(self.store, ref)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.store.compact()

    def _apply(self, batch: DataFrame, ref: BatchRef) -> None:
        """Write one attempt at a batch and commit it."""
        classified = classify_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, changes in batch_changes(classified).items():
                changes.write.mode("errorifexists").parquet(self.store.batch_path(name, ref))
                if self.after_table_written is not None:
                    self.after_table_written(name, ref.batch)
            metrics = live_metrics_of(self.store)
            before = self.store.snapshot() if metrics else None
            for metric in metrics:
                inc = INCREMENTS[metric]
                written = self.store.spark.read.schema(self.store.tables[inc.source].ddl).parquet(
                    self.store.batch_path(inc.source, ref)
                )
                delta = batch_delta(self.store, inc, written, before)
                delta.write.mode("errorifexists").parquet(self.store.batch_path(metric_table(metric), ref))
            for metric in customer_metrics_of(self.store):
                delta = CUSTOMER_METRICS[metric].change(customer_states(self.store, ref, before))
                delta.write.mode("errorifexists").parquet(self.store.batch_path(metric_table(metric), ref))
            newest = classified.where(F.col("reason").isNull()).agg(F.max("created_at").alias("t")).first()["t"]
            self.store.commit(ref, newest)
        finally:
            classified.unpersist()


def start_order_ingest(
    messages: DataFrame,
    store_root: str,
    *,
    starting_tables: dict[str, DataFrame] | None = None,
    trigger: dict | None = None,
    after_table_written: TableHook | None = None,
    refresh: RefreshHook | None = None,
    compact_every: int | None = 50,
    live_metrics: tuple[str, ...] = (),
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the order job on a message stream, keeping its tables under `store_root`.

    starting_tables: customers / orders / order_items to start from on the first start
    (ignored once the store exists). trigger: keyword arguments of
    `DataStreamWriter.trigger`, e.g. {"availableNow": True}; default is Spark's
    micro-batch trigger. compact_every: fold committed batches into a new base every
    n batches, so reads stay proportional to the tables rather than to their history.
    live_metrics: metrics to keep by per-batch deltas, fixed when the store is created
    (orders_per_hour, order_counts, revenue_by_category, reject_rate, returning_customer_rate,
    orders_by_customer_country).
    """
    spark = messages.sparkSession
    if order_store(spark, store_root).is_initialized():
        store = order_store(spark, store_root)
    else:
        chosen = list(live_metrics)
        unknown = set(chosen) - set(INCREMENTS) - set(CUSTOMER_METRICS)
        if unknown:
            raise ValueError(f"unknown live metrics: {sorted(unknown)}")
        if set(chosen) & set(CUSTOMER_METRICS) and CUSTOMER_ORDERS not in chosen:
            chosen.append(CUSTOMER_ORDERS)
        store = order_store(spark, store_root, chosen)
        starting = dict(starting_tables or {})
        for metric in chosen:
            if metric in CUSTOMER_METRICS:
                if "orders" in starting:
                    customers = starting.get("customers", store.empty("customers"))
                    starting[metric_table(metric)] = starting_customer_values(CUSTOMER_METRICS[metric], starting["orders"], customers)
                continue
            inc = INCREMENTS[metric]
            if inc.source in starting:
                starting[metric_table(metric)] = starting_values(inc, starting[inc.source])
        record = spark.createDataFrame([(m,) for m in chosen], "name string")
        record.coalesce(1).write.mode("errorifexists").json(f"{store.root}/_live_metrics")
        store.initialize(starting)
    writer = (
        messages.writeStream.foreachBatch(OrderIngest(store, after_table_written, refresh, compact_every))
        .option("checkpointLocation", store.checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def write_order_tables(batch: DataFrame, batch_id: int, store_root: str, run: str) -> None:
    """Apply one batch of raw messages to an initialized order store, outside a stream.

    For callers with their own `foreachBatch`: `run` names the source of batch ids (for
    a streaming query, its checkpoint's query id), so two sources never share a batch.
    """
    store = order_store(batch.sparkSession, store_root)
    job = OrderIngest(store)
    job._run = run
    job(batch, batch_id)


def read_order_tables(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    """The current customers, orders, order_items and rejects of an order store, all of one state."""
    store = order_store(spark, store_root)
    at = store.snapshot()
    return {name: store.table(name, at=at) for name in ("customers", "orders", "order_items", "rejects")}


def read_current(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """One current table of an order store: customers, orders, order_items or rejects."""
    return order_store(spark, store_root).table(name)


def read_live_metric(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """A metric the order job keeps by deltas; see start_order_ingest for their names."""
    store = order_store(spark, store_root)
    if name in CUSTOMER_METRICS:
        return CUSTOMER_METRICS[name].read(store.table(metric_table(name)))
    return read_metric(store, name)


def read_live_orders_by_country(spark: SparkSession, store_root: str, countries: DataFrame) -> DataFrame:
    """The kept counts of orders by their customer's current country, with its ISO code."""
    counts = read_live_metric(spark, store_root, "orders_by_customer_country")
    return with_iso_code(counts, countries).select("country", "iso_code", "order_count")

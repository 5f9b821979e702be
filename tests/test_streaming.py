"""Streaming jobs over landed files equal their batch definitions, across restarts."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordertide.operators.audit import drop_redeliveries
from ordertide.operators.parse import accepted_events, classify_messages, flatten_orders, one_per_record
from ordertide.plans.current import current_tables, load_sources
from ordertide.plans.audit_sql import UNPAID_ORDER_ALERTS_SQL
from ordertide.sources import tables
from ordertide.streaming import exports, late, live, unpaid
from ordertide.streaming.ingest import read_current, read_live_metric, start_order_ingest
from ordertide.streaming.source import read_file_stream
from tests.oracle import assert_same_rows, normalised


def land(spark, root, landing, files):
    """Write the message table as `files` files in arrival order, one write each."""
    with_t = tables.read_messages(spark, root).withColumn("_t", F.unix_micros("kafka_ts").cast("double"))
    cuts = with_t.approxQuantile("_t", [i / files for i in range(1, files)], 0.0)
    bounds = [float("-inf"), *sorted(set(cuts)), float("inf")]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        chunk = with_t.where((F.col("_t") > lo) & (F.col("_t") <= hi)).drop("_t")
        chunk.coalesce(1).write.mode("append").parquet(landing)
    return landing


def starting(spark, root):
    return {
        "customers": tables.read_customers(spark, root),
        "orders": tables.read_orders(spark, root),
        "order_items": tables.read_items(spark, root),
    }


def rows(df):
    return normalised(df.collect())


@pytest.fixture(scope="module")
def expected(spark, small):
    sources = load_sources(spark, small)
    current = current_tables(sources)
    return {
        "orders": rows(current.orders),
        "customers": rows(current.customers),
        "order_items": rows(current.items),
        "rejects": rows(one_per_record(sources.classified.where(F.col("reason").isNotNull()).select(
            "kafka_partition", "kafka_offset", "kafka_ts", "value", "reason"))),
    }


def test_streamed_tables_equal_batch_tables(spark, small, scratch, expected):
    landing = land(spark, small, f"{scratch}/landing", 3)
    store = f"{scratch}/store"
    refresher = live.metric_refresher({"orders_per_hour": live.LIVE_METRICS["orders_per_hour"]})
    q = start_order_ingest(read_file_stream(spark, landing, 1), store, starting_tables=starting(spark, small),
                           trigger={"availableNow": True}, refresh=refresher, compact_every=2,
                           live_metrics=("orders_per_hour", "order_counts", "revenue_by_category", "reject_rate"))
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    for name, want in expected.items():
        assert rows(read_current(spark, store, name)) == want, name
    from ordertide.operators.metrics import orders_per_hour
    batch_metric = orders_per_hour(current_tables(load_sources(spark, small)).orders)
    assert rows(live.read_live_metric(spark, store, "orders_per_hour")) == rows(batch_metric)
    current = current_tables(load_sources(spark, small))
    from ordertide.operators import metrics
    from ordertide.operators.audit import reject_summary
    from ordertide.streaming.ingest import read_live_metric
    assert rows(read_live_metric(spark, store, "orders_per_hour")) == rows(batch_metric)
    assert rows(read_live_metric(spark, store, "revenue_by_category")) == rows(metrics.revenue_by_category(current.items))
    counts = current.orders.groupBy("channel", "payment_method").agg(F.count(F.lit(1)).alias("order_count"))
    assert rows(read_live_metric(spark, store, "order_counts")) == rows(counts)
    per_day = read_live_metric(spark, store, "reject_rate").agg(F.sum("records"), F.sum("rejected")).first()
    summary = {r["reason"]: r["record_count"] for r in reject_summary(load_sources(spark, small).classified).collect()}
    assert per_day[0] == sum(summary.values())
    assert per_day[1] == sum(v for k, v in summary.items() if k != "accepted")


class Stop(RuntimeError):
    pass


def test_restart_after_a_stop_between_table_writes(spark, small, scratch, expected):
    landing = land(spark, small, f"{scratch}/landing", 4)
    store = f"{scratch}/store"

    def stop(table, batch_id):
        if batch_id == 1 and table == "orders":
            raise Stop("made-up failure between two table writes")

    def start(hook):
        return start_order_ingest(read_file_stream(spark, landing, 1), store, starting_tables=starting(spark, small),
                                  trigger={"availableNow": True}, after_table_written=hook)

    first = start(stop)
    with pytest.raises(Exception):
        first.awaitTermination()
    # The half-written batch is not visible: orders and customers show the same batches.
    from ordertide.streaming.ingest import order_store
    assert [r.batch for r in order_store(spark, store).snapshot().batches] == [0]
    start(None).awaitTermination()
    start(None).awaitTermination()
    for name, want in expected.items():
        assert rows(read_current(spark, store, name)) == want, name


@pytest.fixture(params=["arrival order", "reversed", "by partition"])
def landed(request, spark, small, scratch):
    """Messages in three files, in arrival order, in reverse, or by stream partition."""
    landing = f"{scratch}/landing"
    if request.param == "arrival order":
        return land(spark, small, landing, 3)
    messages = tables.read_messages(spark, small).dropna(subset=["kafka_ts"]).persist()
    cuts = [None, *messages.approxQuantile("kafka_offset", [0.33, 0.66], 0.01), None]
    for k in range(3):
        part = messages.where(F.col("kafka_partition") % 3 == k)
        if request.param == "reversed":
            low, high = cuts[2 - k], cuts[3 - k]
            part = messages.where(F.lit(True) if low is None else F.col("kafka_offset") > low)
            part = part.where(F.lit(True) if high is None else F.col("kafka_offset") <= high)
        part.coalesce(1).write.mode("append").parquet(landing)
    return landing


def committed_rows(spark, store, name):
    """The rows of all committed batches as they lie in the folder, nothing combined."""
    from ordertide.streaming.store import BatchStore

    found = BatchStore(spark, store, {})
    return spark.read.parquet(*[found.batch_path(name, ref) for ref in found.snapshot().batches])


def test_flat_lines_folder_holds_each_line_once(spark, small, scratch, landed):
    out = f"{scratch}/lines"
    for _ in range(2):
        exports.start_flat_lines_export(read_file_stream(spark, landed, 1), out, {"availableNow": True}).awaitTermination()
    batch = rows(flatten_orders(one_per_record(accepted_events(classify_messages(tables.read_messages(spark, small))))))
    assert rows(committed_rows(spark, out, "order_lines")) == batch
    assert rows(exports.read_flat_lines(spark, out)) == batch


def test_redelivery_folder_holds_kept_messages(spark, small, scratch, landed, request):
    out = f"{scratch}/dedup"
    exports.start_redelivery_filter(read_file_stream(spark, landed, 1), out, trigger={"availableNow": True}).awaitTermination()
    want = rows(drop_redeliveries(tables.read_messages(spark, small)))
    assert rows(exports.read_without_redeliveries(spark, out)) == want
    folder = committed_rows(spark, out, "messages")
    withdrawn = folder.where("withdrawn").select("kafka_partition", "kafka_offset")
    assert withdrawn.distinct().count() == withdrawn.count()
    left = folder.where("not withdrawn").join(withdrawn, ["kafka_partition", "kafka_offset"], "left_anti")
    assert rows(left.select("kafka_partition", "kafka_offset", "kafka_ts", "value")) == want
    if "arrival order" in request.node.name:
        assert withdrawn.isEmpty()


def test_late_copies_withdraw_messages(spark, scratch):
    from datetime import timedelta

    # Made up: three copies read backwards, one more than an hour after the others, and one read twice.
    at = dt.datetime(2026, 3, 1, 12)
    batches = [[(0, 3, 70, b"a"), (0, 9, 300, b"a"), (1, 1, 5, None)], [(0, 2, 20, b"a"), (0, 3, 70, b"a")], [(0, 1, 0, b"a")]]
    kept = [{(0, 3), (0, 9), (1, 1)}, {(0, 2), (0, 9), (1, 1)}, {(0, 1), (0, 9), (1, 1)}]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for batch, want in zip(batches, kept):
        data = [(p, o, at + timedelta(minutes=m), v) for p, o, m, v in batch]
        spark.createDataFrame(data, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary").coalesce(1).write.mode("append").parquet(landing)
        exports.start_redelivery_filter(read_file_stream(spark, landing, 1), out, trigger={"availableNow": True}).awaitTermination()
        assert {(r.kafka_partition, r.kafka_offset) for r in exports.read_without_redeliveries(spark, out).collect()} == want


def test_unpaid_order_alerts_do_not_depend_on_the_order_of_files(spark, small, scratch, landed):
    store = f"{scratch}/unpaid"
    for _ in range(2):
        unpaid.start_unpaid_order_watch(read_file_stream(spark, landed, 1), store, {"availableNow": True},
                                        compact_every=2).awaitTermination()
    alerts = unpaid.read_unpaid_order_alerts(spark, store)
    assert not alerts.isEmpty()
    assert_same_rows(alerts, UNPAID_ORDER_ALERTS_SQL, small)


def test_alerts_are_written_when_due_and_withdrawn_by_late_events(spark, scratch):
    # Made up: order A waits; B moves the clock on; a late payment of A ends its wait after five hours.
    at = dt.datetime(2026, 3, 1, 12)

    def event(offset, hours, order, status):
        text = ('{"order_id":"%s","created_at":"2026-03-01T12:00:00+00:00","status":"%s","total_amount":1.0,'
                '"customer":{"customer_id":"C-00001"},"items":[{"product_id":"P-00001","quantity":1}]}' % (order, status))
        return 0, offset, at + dt.timedelta(hours=hours), text.encode()

    steps = [([event(1, 0, "A", "placed")], set(), 0), ([event(3, 24, "B", "paid")], set(), 0), ([event(4, 25, "B", "paid")], {"A"}, 1),
             ([event(5, 26, "B", "paid")], {"A"}, 1), ([event(2, 5, "A", "paid")], set(), 2)]
    landing, store = f"{scratch}/landing", f"{scratch}/alerts"
    for batch, want, written in steps:
        spark.createDataFrame(batch, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary").coalesce(1).write.mode("append").parquet(landing)
        unpaid.start_unpaid_order_watch(read_file_stream(spark, landing, 1), store, {"availableNow": True}).awaitTermination()
        assert {r.order_id for r in unpaid.read_unpaid_order_alerts(spark, store).collect()} == want
        assert committed_rows(spark, store, "alerts").count() == written


def test_customer_metrics_equal_batch_metrics_after_every_batch(spark, small, scratch, landed):
    from ordertide.operators import metrics
    from ordertide.streaming.ingest import read_live_orders_by_country, read_order_tables

    store, countries, checked = f"{scratch}/store", tables.read_countries(spark, small), []

    def compare(_, ref):
        current = read_order_tables(spark, store)
        rate = metrics.returning_customer_rate(current["orders"])
        assert rows(read_live_metric(spark, store, "returning_customer_rate")) == rows(rate)
        by_country = metrics.orders_by_country(current["orders"], current["customers"], countries)
        assert rows(read_live_orders_by_country(spark, store, countries)) == rows(by_country)
        checked.append(ref.batch)

    start_order_ingest(read_file_stream(spark, landed, 1), store, starting_tables=starting(spark, small),
                       trigger={"availableNow": True}, refresh=compare, compact_every=2,
                       live_metrics=("returning_customer_rate", "orders_by_customer_country")).awaitTermination()
    assert checked == [0, 1, 2]


def test_buying_sessions_do_not_depend_on_the_order_of_files(spark, small, scratch, landed):
    from ordertide.plans.customers_sql import BUYING_SESSIONS_SQL

    store = f"{scratch}/store"
    refresher = live.metric_refresher({"buying_sessions": live.LIVE_METRICS["buying_sessions"]})
    start_order_ingest(read_file_stream(spark, landed, 1), store, starting_tables=starting(spark, small),
                       trigger={"availableNow": True}, refresh=refresher).awaitTermination()
    assert_same_rows(live.read_live_metric(spark, store, "buying_sessions"), BUYING_SESSIONS_SQL, small)


def test_a_batch_lists_only_recent_markers(spark, scratch):
    from ordertide.streaming.store import BatchRef, BatchStore, new_attempt

    store = BatchStore(spark, f"{scratch}/store", {})
    store.initialize({})
    listed = []
    for k in range(24):
        assert store.committed_attempt("run", k) is None
        store.commit(new_attempt("run", k), dt.datetime(2026, 3, 1) + dt.timedelta(days=k))
        listed.append(store.commits().count())
        if k % 4 == 3:
            store.compact()
    assert max(listed[8:]) <= 8
    assert store.committed_attempt("run", 3) == BatchRef("run", 3, "folded")
    assert store.snapshot().committed == 24
    assert store.max_event_time() == dt.datetime(2026, 3, 24)


def test_order_value_tile_shows_the_day_in_utc(monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Pacific/Kiritimati")
    time.tzset()
    try:
        shown = []
        monkeypatch.setattr(live.metrics, "average_order_value_day", lambda orders, day: shown.append(day))
        live.dashboard_metrics()["average_order_value"](type("Tables", (), {"orders": None}))
        assert shown == [dt.datetime.now(dt.UTC).date().isoformat()]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_live_metrics_survive_a_failure_after_commit(spark, small, scratch):
    landing, store = land(spark, small, f"{scratch}/landing", 3), f"{scratch}/store"
    failed = []

    def fail_once(store, ref):
        if ref.batch == 1 and not failed:
            failed.append(ref)
            raise RuntimeError("made up for the test: the job stops after a commit")

    def start():
        return start_order_ingest(read_file_stream(spark, landing, 1), store, trigger={"availableNow": True},
                                  live_metrics=("order_counts", "reject_rate"), refresh=fail_once)

    with pytest.raises(Exception):
        start().awaitTermination()
    start().awaitTermination()
    assert failed
    counted = read_live_metric(spark, store, "order_counts")
    total = [c for c, t in counted.dtypes if t == "bigint"][0]
    assert counted.agg(F.sum(total)).first()[0] == read_current(spark, store, "orders").count()
    records = tables.read_messages(spark, small).dropDuplicates(["kafka_partition", "kafka_offset"]).count()
    assert read_live_metric(spark, store, "reject_rate").agg(F.sum("records")).first()[0] == records


def test_late_event_counts_match_a_brute_force_replay(spark, small, scratch):
    files = 4
    landing = land(spark, small, f"{scratch}/landing", files)
    store = f"{scratch}/late"
    delay = dt.timedelta(minutes=10)
    late.start_late_event_counts(read_file_stream(spark, landing, 1), store, delay, {"availableNow": True}).awaitTermination()
    got = {r["hour"]: r["late_events"] for r in late.read_late_event_counts(spark, store).collect()}
    # Brute force: replay the landed files in write order with pandas.
    per_file = (
        spark.read.parquet(landing).withColumn("file", F.input_file_name()).select("file", "kafka_partition",
                                                                                    "kafka_offset", "kafka_ts", "value")
    )
    events = one_per_record(accepted_events(classify_messages(per_file.drop("file")))).select(
        "kafka_partition", "kafka_offset", "created_at")
    files_of = per_file.select("file", "kafka_partition", "kafka_offset").distinct()
    pdf = events.join(files_of, ["kafka_partition", "kafka_offset"]).where(F.col("created_at").isNotNull()).toPandas()
    mtimes = spark.read.format("binaryFile").load(landing).select("path", "modificationTime").toPandas()
    order = list(mtimes.sort_values(["modificationTime", "path"])["path"])
    seen, want = None, {}
    for f in order:
        batch = pdf[pdf["file"].str.endswith(f.split("/")[-1])]
        if seen is not None:
            watermark = seen - delay
            hours = batch["created_at"].dt.floor("h")
            for h in hours[hours + pd.Timedelta(hours=1) <= watermark]:
                want[h.to_pydatetime()] = want.get(h.to_pydatetime(), 0) + 1
        if len(batch):
            top = batch["created_at"].max().to_pydatetime()
            seen = top if seen is None else max(seen, top)
    assert got == want


def test_dashboard_refresh_tiles_equal_batch_metrics(spark, small, scratch):
    from ordertide.operators import metrics

    landing = land(spark, small, f"{scratch}/landing", 2)
    store = f"{scratch}/store"
    countries = tables.read_countries(spark, small)
    refresher = live.metric_refresher(live.dashboard_metrics(as_of="2026-04-15"), countries=countries)
    start_order_ingest(read_file_stream(spark, landing, 1), store, starting_tables=starting(spark, small),
                       trigger={"availableNow": True}, refresh=refresher).awaitTermination()
    current = current_tables(load_sources(spark, small))
    expected = {
        "orders_per_hour": metrics.orders_per_hour(current.orders),
        "revenue_by_category": metrics.revenue_by_category(current.items),
        "average_order_value": metrics.average_order_value_day(current.orders, "2026-04-15"),
        "returning_customer_rate": metrics.returning_customer_rate(current.orders),
        "orders_by_payment_method": metrics.orders_by_payment_method(current.orders),
        "orders_by_channel": metrics.orders_by_channel(current.orders),
        "orders_by_country": metrics.orders_by_country(current.orders, current.customers, countries),
        "price_vs_quantity": metrics.price_vs_quantity(current.items),
    }
    for name, want in expected.items():
        assert rows(live.read_live_metric(spark, store, name)) == rows(want), name


def test_batches_applied_outside_a_stream_equal_batch_tables(spark, small, scratch, expected):
    from ordertide.streaming.ingest import order_store, read_order_tables, write_order_tables

    store_root = f"{scratch}/store"
    order_store(spark, store_root).initialize(starting(spark, small))
    messages = tables.read_messages(spark, small)
    middle = messages.select(F.unix_micros("kafka_ts").cast("double").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    later = F.unix_micros("kafka_ts").cast("double") > F.lit(middle)
    write_order_tables(messages.where(later), 0, store_root, "manual")
    write_order_tables(messages.where(~later), 1, store_root, "manual")
    current = read_order_tables(spark, store_root)
    for name, want in expected.items():
        assert rows(current[name]) == want, name


def test_compaction_keeps_every_file_and_every_read(spark, small, scratch, expected):
    import os

    from ordertide.streaming.ingest import order_store, read_order_tables, write_order_tables

    store_root = f"{scratch}/store"
    order_store(spark, store_root).initialize(starting(spark, small))
    write_order_tables(tables.read_messages(spark, small), 0, store_root, "manual")

    def files():
        return {os.path.join(d, f) for d, _, fs in os.walk(store_root) for f in fs}

    before = files()
    order_store(spark, store_root).compact()
    compacted = files()
    assert before < compacted
    assert order_store(spark, store_root).snapshot().batches == []
    order_store(spark, store_root).compact()
    assert compacted == files()
    current = read_order_tables(spark, store_root)
    for name, want in expected.items():
        assert rows(current[name]) == want, name

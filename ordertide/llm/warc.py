"""WARC archives of web pages, and the capture history merged from the archives' indexes.

Tasks write archives of bounded size with one record per page. A payload that another page has
too is stored once: the page with the smallest id holds it, and the others are revisits of that
record. Reading an archive back gives a run: its captures sorted by URL key and time. The runs
are merged by a loser tree into one history. Merging is split by ranges of (URL key, time, page),
so a site or page with very many captures is merged by many tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.session import new_work_dir

ARCHIVE_BYTES = 32_000_000
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_TIME = "1970-01-01T00:00:00Z"
CAPTURE = (
    "page_id bigint, url_key string, captured_at string, payload_bytes bigint, payload_digest string,"
    " record_type string, refers_to bigint"
)
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def url_key(url: str) -> str:
    """A sort key that brings a site's pages together: host reversed, then path and query."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.strip().lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    port = f":{port}" if port not in (None, 80, 443) else ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def warc_record(page_id: int | None, url: str, time: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if refers_to is given."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {time}", f"WARC-Target-URI: {UNSAFE.sub(lambda c: f'%{ord(c[0]):02X}', url)}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of the records of an uncompressed archive stream."""
    while stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_capture(headers: dict[str, str], content: bytes) -> tuple:
    """The CAPTURE row of a record, its size and digest taken from the payload where it has one."""
    page = lambda name: int(x) if (x := headers.get(name, "")[10:-1]) else None
    http, _, payload = content.partition(b"\r\n\r\n")
    kind, digest, size = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:"), len(payload)
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    else:
        digest = hashlib.sha256(payload).hexdigest()
    return (page("WARC-Record-ID"), url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], size, digest, kind, page("WARC-Refers-To"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write gzipped archives of pages (page_id, url, html) to a shared folder; returns their paths.

    Takes the time from a column captured_at if there is one. A null html is an empty payload
    and a null url an empty one. A task that runs again writes new files, and only the files of
    the attempt that counted are returned. The result is stored.
    """
    spark = pages.sparkSession
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns else F.lit(None)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce(time, F.lit(NO_TIME)).alias("time"),
        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    path = new_work_dir(spark, "shared-payloads")
    (
        pages.where(F.length("payload") >= LEAST_SHARED).groupBy("digest")
        .agg(F.min("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(path)
    )
    refers_to = F.when(F.col("holder") != F.coalesce("page_id", F.lit(-1)), F.col("holder"))
    rows = pages.join(spark.read.parquet(path), "digest", "left").select(
        "page_id", "url", "time", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out, size, paths = None, 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    paths.append(f"{base}/{uuid.uuid4().hex}.warc.gz")
                    out, size = files.open_output_stream(paths[-1], compression=None), 0
                record = warc_record(*row)
                out.write(gzip.compress(record, 4))
                size += len(record)
                if size >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    listed = new_work_dir(spark, "archives")
    rows.mapInArrow(write, "path string").write.parquet(listed)
    return spark.read.parquet(listed)


def read_runs(archives: DataFrame, folder: str) -> DataFrame:
    """The captures of each archive as a run (its path), sorted by URL key, time and page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_input_file(path) as raw, gzip.open(raw) as stream:
                    captures = sorted((read_capture(*r) for r in read_records(stream)), key=capture_order)
                yield as_batch(captures, [path] * len(captures))

    return archives.repartition(max(1, archives.count()), "path").mapInArrow(read, CAPTURE + ", run string")


def capture_order(capture: tuple) -> tuple:
    return capture[1], capture[2], -1 if capture[0] is None else capture[0]


def as_batch(captures: list[tuple], last: list) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = list(zip(*captures)) if captures else [()] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(last)],
        names=[*(c.split()[0] for c in CAPTURE.split(", ")), "last"])


def merge_runs(runs: list[list], order: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: one comparison per level for each item given out.

    tree[1:] holds the run that lost at each inner node, tree[0] the winner. Ties go to the
    earlier run.
    """
    k, at = len(runs), [0] * len(runs)
    key = lambda run: (0, order(runs[run][at[run]]), run) if at[run] < len(runs[run]) else (1, (), run)
    keys, tree = [key(run) for run in range(k)], [-1] * max(k, 1)
    for run in range(k):
        node = (run + k) // 2
        while node and tree[node] >= 0:
            if keys[tree[node]] < keys[run]:
                tree[node], run = run, tree[node]
            node //= 2
        tree[node] = run
    while k and keys[winner := tree[0]][0] == 0:
        yield runs[winner][at[winner]]
        at[winner] += 1
        keys[winner] = key(winner)
        node = (winner + k) // 2
        while node:
            if keys[tree[node]] < keys[winner]:
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[0] = winner


def merge_captures(runs: DataFrame, captures_in_task: int = 100_000) -> DataFrame:
    """All captures in the order of URL key, time and page: by `part`, then `place` within it.

    The runs must be stored. Each task gets its range of every run and merges them.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[str, list] = {}
        for batch in batches:
            for *capture, run in zip(*(c.to_pylist() for c in batch.columns)):
                own.setdefault(run, []).append(tuple(capture))
        merged = list(merge_runs(list(own.values()), capture_order))
        yield as_batch(merged, range(len(merged)))

    order = ["url_key", "captured_at", "page_id"]
    parts = runs.count() // captures_in_task + 1
    return (
        runs.repartitionByRange(parts, *order).sortWithinPartitions("run", *order)
        .mapInArrow(merge, CAPTURE + ", place bigint").withColumn("part", F.spark_partition_id())
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to WARC archives in the session's shared folder, read them back and merge them.

    Returns one row per page: page_id, payload_bytes, payload_digest (SHA-256), record_type
    (response or revisit), refers_to, url_key, captured_at, part and place. Of equal payloads of
    LEAST_SHARED bytes or more, the smallest page_id is the response. Repeated page_ids keep
    their rows.
    """
    folder, path = new_work_dir(pages.sparkSession, "warc"), new_work_dir(pages.sparkSession, "runs")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    read_runs(write_archives(pages, folder), folder).write.parquet(path)
    return merge_captures(pages.sparkSession.read.parquet(path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "part", "place")

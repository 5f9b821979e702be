"""The order message stream: Kafka in production, landed Parquet files offline.

Both forms yield the same columns (kafka_partition, kafka_offset, kafka_ts, value), so
every job downstream runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schemas import MESSAGE_SCHEMA


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "orders",
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to the order topic. `starting_offsets` only applies to a first start;
    a restart resumes from the checkpoint. Needs the Spark Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.options(**options).load()
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value"),
    )


def read_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, latest_first: bool = False
) -> DataFrame:
    """Landed message files (Parquet with the record columns) read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", str(latest_first).lower())
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_order_stream(spark: SparkSession, format: str = "kafka", **options) -> DataFrame:
    """The order message stream from Kafka (`format="kafka"`, options as in
    `read_kafka_stream`) or from landed files (`format="files"`, options as in
    `read_file_stream`)."""
    if format == "kafka":
        return read_kafka_stream(spark, **options)
    if format == "files":
        return read_file_stream(spark, **options)
    raise ValueError("format must be 'kafka' or 'files'")

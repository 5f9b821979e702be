"""Reading the order tables and the raw message table from a folder of Parquet tables.

Each table is `<root>/<name>.parquet` (a file or a folder of part files). Readers select
the columns they need with explicit types, so Catalyst prunes the scan and a table
written by another tool (timestamps with or without zone, wider integers) still loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schemas import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS

MESSAGE_TYPES = {
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_ts": "timestamp",
    "value": "binary",
}
CUSTOMER_TYPES = {
    "customer_id": "string",
    "full_name": "string",
    "email": "string",
    "country": "string",
    "device": "string",
    "segment": "string",
    "age": "int",
    "src_ts": "timestamp",
    "src_partition": "int",
    "src_offset": "bigint",
}
ORDER_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "created_at": "timestamp",
    "currency": "string",
    "status": "string",
    "channel": "string",
    "payment_method": "string",
    "total_amount": "double",
    "src_ts": "timestamp",
    "src_partition": "int",
    "src_offset": "bigint",
}
ITEM_TYPES = {
    "order_id": "string",
    "product_id": "string",
    "item_pos": "int",
    "product_name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "line_total": "double",
    "src_ts": "timestamp",
    "src_partition": "int",
    "src_offset": "bigint",
}
CATALOG_TYPES = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "unit_price": "double",
}
COUNTRY_TYPES = {"code": "string", "iso_code": "string", "country_name": "string"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw stream records: kafka_partition, kafka_offset, kafka_ts, value."""
    return _typed(spark.read.parquet(table_path(root, "order_messages")), MESSAGE_TYPES)


def read_customers(spark: SparkSession, root: str, name: str = "shop_customers") -> DataFrame:
    return _typed(spark.read.parquet(table_path(root, name)), CUSTOMER_TYPES).select(*CUSTOMER_COLUMNS)


def read_orders(spark: SparkSession, root: str, name: str = "shop_orders") -> DataFrame:
    return _typed(spark.read.parquet(table_path(root, name)), ORDER_TYPES).select(*ORDER_COLUMNS)


def read_items(spark: SparkSession, root: str, name: str = "shop_order_items") -> DataFrame:
    return _typed(spark.read.parquet(table_path(root, name)), ITEM_TYPES).select(*ITEM_COLUMNS)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(root, "catalog")), CATALOG_TYPES)


def read_countries(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(root, "countries")), COUNTRY_TYPES)

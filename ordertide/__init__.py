"""ordertide: order-stream analytics on Spark.

Raw order messages (nested JSON, one per order event) are parsed under a fixed schema,
bad records are quarantined with a reason, and customers, orders and order lines are
kept current by replay-safe keyed upserts, in batch or with Structured Streaming. The
dashboard metrics and audit reports are computed from those current tables.
"""

__version__ = "0.1.0"

"""Identifiers and text fields as the order producer formats them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_key(n: Column) -> Column:
    """`C-` and the number with at least five digits (wider numbers are not cut)."""
    return F.format_string("C-%05d", n)


def order_key(ts: Column, n: Column) -> Column:
    """`ORD-`, the UTC day of ts as yyyyMMdd, and the number with at least six digits."""
    return F.format_string("ORD-%s-%06d", F.date_format(ts, "yyyyMMdd"), n)


def product_key(n: Column) -> Column:
    """`P-` and the number with at least three digits."""
    return F.format_string("P-%03d", n)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space."""
    return F.concat_ws(" ", first, last)


def email_for(n: Column) -> Column:
    """Mailbox address of the unpadded customer number."""
    return F.format_string("user%d@example.com", n)


def iso_timestamp(ts: Column) -> Column:
    """ISO-8601 text with microseconds and the UTC offset written as +00:00.

    The session time zone must be UTC, as the job's sessions set it.
    """
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")

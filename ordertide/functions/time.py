"""Event-time parsing and time differences.

created_at must be ISO-8601 with a time-zone offset (`Z` or `±HH:MM`) and an optional
fraction of up to six digits. Anything else, including impossible calendar dates, is
null rather than an error, so one bad value never fails a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted created_at layout: date, 'T', time, optional fraction, offset.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def event_time(text: Column) -> Column:
    """The UTC instant of an ISO-8601 text with offset; null when it is not a valid time."""
    return F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later − earlier in seconds, with microsecond precision, as double."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("double") / F.lit(1_000_000.0)

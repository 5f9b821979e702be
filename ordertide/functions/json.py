"""Strict JSON checks on message text.

`from_json` is lenient: truncated text still yields a partly filled record. Whether a
message is a JSON object at all is therefore decided separately, with
`json_object_keys`, which walks the whole document and returns null for anything that
is not one complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_level_fields(text: Column) -> Column:
    """Top-level keys of a JSON object, or null when the text is not one JSON object."""
    return F.json_object_keys(text)


def holds_one_value(text: Column) -> Column:
    """True when valid UTF-8 text is one JSON value with nothing after it; false otherwise."""
    return F.coalesce(
        F.is_valid_utf8(text) & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1), F.lit(False)
    )


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one complete, strictly written JSON object; never null."""
    strict = F.try_parse_json(text).isNotNull() & top_level_fields(text).isNotNull()
    return F.coalesce(holds_one_value(text) & strict, F.lit(False))

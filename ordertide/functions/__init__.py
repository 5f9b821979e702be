"""Column expressions shared by the operators: JSON checks, event time, money and keys."""

from ordertide.functions.json import is_json_object, top_level_fields
from ordertide.functions.keys import customer_key, email_for, full_name, iso_timestamp, order_key, product_key
from ordertide.functions.money import cents, cents_sum, half_up_cents
from ordertide.functions.time import event_time, seconds_between

__all__ = [
    "cents",
    "cents_sum",
    "customer_key",
    "email_for",
    "event_time",
    "full_name",
    "half_up_cents",
    "is_json_object",
    "iso_timestamp",
    "order_key",
    "product_key",
    "seconds_between",
    "top_level_fields",
]

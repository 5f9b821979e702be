"""Reject reasons for generated messy messages equal a brute force built on Python's
strict JSON parser. All messages are made up for the test."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.operators.parse import classify_messages
from ordertide.schemas import MESSAGE_SCHEMA


def _strict(text):
    def refuse(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=refuse)


def expected_reason(raw):
    if raw is None:
        return "malformed"
    try:
        event = _strict(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    customer = event.get("customer")
    if event.get("order_id") is None or not isinstance(customer, dict) or customer.get("customer_id") is None:
        return "null_key"
    items = event.get("items")
    if not isinstance(items, list) or len(items) == 0:
        return "no_items"
    return None


line = st.fixed_dictionaries(
    {"product_id": st.sampled_from(["P-1", "P-2", None]), "quantity": st.sampled_from([1, 2, "3", None])}
)
event = st.fixed_dictionaries(
    {},
    optional={
        "order_id": st.sampled_from(["ORD-1", "ORD-2", None]),
        "created_at": st.sampled_from(["2026-03-01T10:00:00+00:00", "nope", ""]),
        "total_amount": st.sampled_from([12.5, "12.5", None]),
        "customer": st.one_of(
            st.none(), st.just("C-1"),
            st.fixed_dictionaries({}, optional={"customer_id": st.sampled_from(["C-1", None]), "age": st.sampled_from([30, "30"])}),
        ),
        "items": st.one_of(st.none(), st.just("P-1"), st.lists(line, max_size=3)),
        "coupon": st.just("SPRING"),
    },
)


@st.composite
def message(draw):
    text = json.dumps(draw(event))
    shape = draw(st.sampled_from(["plain", "truncated", "spaced", "array", "tail", "literal", "null"]))
    if shape == "truncated":
        text = text[: draw(st.integers(min_value=0, max_value=max(0, len(text) - 1)))]
    elif shape == "spaced":
        text = draw(st.sampled_from([" ", "\n", "\t", "\r\n"])) + text + draw(st.sampled_from([" ", "\n", "\t\n"]))
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "tail":
        text = text + " x"
    elif shape == "literal":
        text = draw(st.sampled_from(["null", "42", '"text"', "true"]))
    return None if shape == "null" else text.encode("utf-8")


@settings(max_examples=8, deadline=None)
@given(st.lists(message(), min_size=1, max_size=40))
def test_reject_reasons_match_a_strict_parser(spark, raws):
    rows = [(0, i, dt.datetime(2026, 3, 1), raw) for i, raw in enumerate(raws)]
    got = classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).select("kafka_offset", "reason").collect()
    assert {r["kafka_offset"]: r["reason"] for r in got} == {i: expected_reason(raw) for i, raw in enumerate(raws)}


# Made-up texts that a lenient parser takes for an order.
_ORDER = '{"order_id": "ORD-1", "customer": {"customer_id": "C-1"}, "items": [{"product_id": "P-1"}]}'


@pytest.mark.parametrize(
    "text, reason",
    [
        (_ORDER.encode(), None),
        (b" \n" + _ORDER.encode() + b"\r\n ", None),
        (_ORDER.replace('"', "'").encode(), "malformed"),
        ((_ORDER + _ORDER).encode(), "malformed"),
        ((_ORDER + "," + _ORDER).encode(), "malformed"),
        ((_ORDER + "}").encode(), "malformed"),
        ((_ORDER + " junk}").encode(), "malformed"),
        (_ORDER.replace("{", '{"total_amount": NaN, ', 1).encode(), "malformed"),
        (_ORDER.encode().replace(b"ORD-1", b"ORD-\xff"), "malformed"),
    ],
)
def test_only_strict_json_objects_are_accepted(spark, text, reason):
    raw = spark.createDataFrame([(0, 0, dt.datetime(2026, 3, 1), text)], MESSAGE_SCHEMA)
    assert classify_messages(raw).first()["reason"] == reason


def test_text_fields_of_another_type_are_null(spark):
    # Made up: each mistyped field stands beside one whose text looks like a mistyped field.
    text = (
        r'{"order_id": "ORD-1", "status": {"a": [1]}, "channel" : 17, "currency": "\"status\": 5", "payment_method": null,'
        r' "customer": {"customer_id": "C-1", "email": true, "full_name": "n"}, "items": [{"product_id": 5, "category": "{}"}]}'
    )
    raw = spark.createDataFrame([(0, 0, dt.datetime(2026, 3, 1), text.encode())], MESSAGE_SCHEMA)
    got = classify_messages(raw).first()
    assert got["reason"] is None and got["order_id"] == "ORD-1" and got["currency"] == '"status": 5'
    assert (got["status"], got["channel"], got["payment_method"], got["customer"]["email"]) == (None,) * 4
    assert got["customer"]["full_name"] == "n"
    assert (got["items"][0]["product_id"], got["items"][0]["category"]) == (None, "{}")

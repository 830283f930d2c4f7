"""Decoding and validation of single order messages, one irregularity at a time."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from orderlake.operators.decode import classify_messages, decode_order_messages, order_rejects
from tests.messages import messages_df, order_payload

# Made-up order messages for the test; each case below corrupts or bends one thing.
BASE = dict(order_id=1001, customer_id=101, product_id=1, product_name="Laptop", quantity=1, price=999.99,
            total=999.99, order_date="2024-01-01T23:30:00", payment_method="Credit Card",
            shipping_address="1 Main St")


def _with(**changes) -> str:
    body = {**BASE, **changes}
    return json.dumps({k: v for k, v in body.items() if v is not _DROP})


_DROP = object()


def classify(spark, payloads):
    rows = classify_messages(messages_df(spark, payloads)).orderBy("seq").collect()
    return [(r["reject_reason"], r) for r in rows]


@pytest.mark.parametrize("payload,reason", [
    ("{bad", "malformed"),
    ("[1]", "malformed"),
    ("null", "malformed"),
    ("", "malformed"),
    ('"order"', "malformed"),
    (_with()[:40], "malformed"),
    (_with() + " trailing", "malformed"),
    (_with(payment_method=_DROP), "missing_field"),
    ("{}", "missing_field"),
    (_with(order_id=None), "null_required"),
    (_with(order_date=None), "null_required"),
    (_with(order_date="nope"), "bad_value"),
    (_with(order_date="2024"), "bad_value"),
    (_with(order_date="06/14/2024 10:00"), "bad_value"),
    (_with(order_date="2024-02-30T10:00:00"), "bad_value"),
    (_with(total=100000000.0), "bad_value"),
    (_with(total=99999999.995), "bad_value"),
    (_with(quantity=2.5), "bad_value"),
    (_with(order_id="7x"), "bad_value"),
    (_with(customer_id=True), "bad_value"),
    (_with(product_name="x" * 101), "too_long"),
    (_with(payment_method="y" * 51), "too_long"),
    (_with(shipping_address="z" * 201), "too_long"),
])
def test_rejected(spark, payload, reason):
    [(got, _)] = classify(spark, [payload])
    assert got == reason


def test_first_failing_reason_wins(spark):
    payload = _with(order_id=None, quantity=2.5, product_name="x" * 101)
    [(got, _)] = classify(spark, [payload])
    assert got == "null_required"


@pytest.mark.parametrize("payload,field,value", [
    (_with(payment_method=None), "payment_method", None),
    (_with(extra="kept out"), "order_id", 1001),
    (_with(order_id="7"), "order_id", 7),
    (_with(quantity="3"), "quantity", 3),
    (_with(total=1.005), "total", Decimal("1.01")),
    (_with(total="12.345"), "total", Decimal("12.35")),
    (_with(total=496.665), "total", Decimal("496.67")),
    (_with(total=143.92499999999998), "total", Decimal("143.92")),
    (_with(total=-1.005), "total", Decimal("-1.01")),
    (_with(total=2099.9700000000003), "total", Decimal("2099.97")),
    (_with(total=99999999.99), "total", Decimal("99999999.99")),
    (_with(order_date="2024-01-01T23:00:00-05:00"), "order_date", dt.datetime(2024, 1, 1, 23, 0)),
    (_with(order_date="2024-01-01T23:00:00Z"), "order_date", dt.datetime(2024, 1, 1, 23, 0)),
    (_with(order_date="2024-01-01 23:00:00.123456"), "order_date", dt.datetime(2024, 1, 1, 23, 0, 0, 123456)),
    (_with(order_date="2024-01-01"), "order_date", dt.datetime(2024, 1, 1)),
    (_with(total=None), "total", None),
    (_with(product_name=" Laptop ", shipping_address="Café Straße 5"), "product_name", " Laptop "),
    (_with(shipping_address="Café Straße 5"), "shipping_address", "Café Straße 5"),
    (_with(product_name="é" * 100), "product_name", "é" * 100),
])
def test_accepted_and_converted(spark, payload, field, value):
    [(reason, row)] = classify(spark, [payload])
    assert reason is None
    assert row[field] == value


def test_non_objects_decode_to_all_null(spark):
    rows = decode_order_messages(messages_df(spark, ["[1]", "{bad"])).collect()
    assert all(all(v is None for k, v in r.asDict().items() if k != "seq") for r in rows)


def test_rejected_fields_still_decode_where_they_convert(spark):
    [row] = decode_order_messages(messages_df(spark, [_with(quantity=2.5)])).collect()
    assert row["quantity"] is None and row["order_id"] == 1001


def test_redelivered_bad_message_is_listed_each_time(spark):
    bad = _with(order_date="nope")
    rows = order_rejects(messages_df(spark, [bad, order_payload(1002, 101, 3, 3, 449.97,
                                                                 "2024-01-03T08:15:00", "PayPal"), bad])).collect()
    assert sorted(r["seq"] for r in rows) == [1, 3]


def test_money_from_top_level_key_only(spark):
    # Made-up payloads: a nested object with its own "total" before the real one,
    # and a repeated top-level key (the last one counts, as in the JSON parse).
    nested = _with(extra={"total": 5}, total=12.345).replace('"extra": {"total": 5}, ', "")
    nested = '{"extra": {"total": 5}, ' + nested[1:]
    repeated = _with(total=1.005)[:-1] + ', "total": 2.005}'
    got = [row["total"] for _, row in classify(spark, [nested, repeated])]
    assert got == [Decimal("12.35"), Decimal("2.01")]

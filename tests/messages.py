"""Building small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from orderlake.schemas import ORDER_MESSAGES

# The store's five seed catalog products: id -> (name, list price).
CATALOG = {1: ("Laptop", 999.99), 2: ("Smartphone", 699.99), 3: ("Headphones", 149.99),
           4: ("Tablet", 399.99), 5: ("Smartwatch", 249.99)}

# Eleven made-up messages covering the awkward cases: no fraction, float noise, an id reused
# across batches, a replay within a batch, a late and a future-dated order, a month 13 later.
# (seq, order_id, customer_id, product_id, quantity, total, order_date, payment_method)
ELEVEN = [
    (1, 1001, 101, 1, 1, 999.99, "2024-01-01T23:30:00", "Credit Card"),
    (2, 1002, 101, 3, 3, 449.97, "2024-01-03T08:15:00.250000", "PayPal"),
    (3, 1003, 102, 2, 3, 2099.9700000000003, "2024-01-31T23:59:59.999999", "Debit Card"),
    (4, 1004, 102, 5, 1, 249.99, "2024-02-01T00:00:00", "Credit Card"),
    (5, 1001, 103, 4, 2, 799.98, "2024-02-10T12:00:00", "PayPal"),
    (6, 1005, 104, 4, 1, 399.99, "2024-04-15T12:30:00", "Debit Card"),
    (7, 1006, 101, 1, 2, 1999.98, "2025-02-03T08:00:00", "PayPal"),
    (8, 1007, 104, 5, 4, 999.96, "2025-02-10T09:00:00", "Credit Card"),
    (9, 1007, 104, 5, 4, 999.96, "2025-02-10T09:00:00", "Credit Card"),
    (10, 1008, 105, 3, 1, 149.99, "2025-02-02T18:00:00", "PayPal"),
    (11, 1009, 106, 2, 1, 699.99, "2025-02-11T00:00:00", "Debit Card"),
]

BASE_ARRIVAL = dt.datetime(2025, 2, 11, 12, 0, tzinfo=dt.timezone.utc)


def order_payload(order_id, customer_id, product_id, quantity, total, order_date, payment_method) -> str:
    name, price = CATALOG[product_id]
    # Invented orders for the test, shaped like the producer's messages.
    return json.dumps({
        "order_id": order_id, "customer_id": customer_id, "product_id": product_id, "product_name": name,
        "quantity": quantity, "price": price, "total": total, "order_date": order_date,
        "payment_method": payment_method, "shipping_address": "1 Main St"})


def message_rows(payloads: list[str], first_seq: int = 1) -> list[tuple]:
    return [(first_seq + i, 0, first_seq + i, BASE_ARRIVAL + dt.timedelta(seconds=first_seq + i), p)
            for i, p in enumerate(payloads)]


def messages_df(spark, payloads: list[str], first_seq: int = 1):
    return spark.createDataFrame(message_rows(payloads, first_seq), ORDER_MESSAGES)


def eleven_payloads() -> list[str]:
    return [order_payload(*row[1:]) for row in ELEVEN]

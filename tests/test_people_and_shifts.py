"""Account identities, data export, topic profile, offers by taste and sales shifts against brute force."""

import datetime as dt
import json
import math
import random
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from orderlake import jobs
from orderlake.operators.decode import classify_messages
from orderlake.operators.identities import customer_identities
from orderlake.operators.taste import recommend_by_taste
from orderlake.plans.sales_shifts import product_sales_shifts, split_levels
from orderlake.schemas import CUSTOMERS, ORDER_FIELDS, ORDERS, PRODUCTS
from orderlake.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_people(accounts):
    """{id: (person, accounts)} of (id, name parts, email key) by comparing all pairs."""
    person = {i: i for i, _, _ in accounts}
    for i, name, email in accounts:
        for j, other, address in accounts:
            if email and address and (email == address or (name and name == other and edits(email, address) <= 2)):
                old, new = sorted((person[i], person[j]))[::-1]
                person = {k: new if p == old else p for k, p in person.items()}
    return {i: (p, sum(q == p for q in person.values())) for i, p in person.items()}


@pytest.mark.parametrize("compared_directly", [0, 3, 32])
def test_people_equal_comparison_of_all_pairs(spark, compared_directly):
    rng = random.Random(3)
    # Made-up names and addresses.
    names = [("Ann Lee", "ann lee"), ("LEE,  Ann", "ann lee"), ("Bo", "bo"), (None, ""), (" , ", "")]
    rows, plain = [], []
    for i in range(1, 161):
        name, parts = rng.choice(names)
        email = rng.choice([None, " ", *["".join(rng.choices("abcdé😀", k=rng.randint(1, 7))) for _ in range(9)]])
        rows.append((i, name, email and f" {email.upper()} ", None))
        plain.append((i, parts, (email or "").strip()))
    found = customer_identities(spark.createDataFrame(rows, CUSTOMERS), compared_directly).collect()
    assert len(found) == len(rows)
    assert {r.customer_id: (r.person_id, r.accounts) for r in found} == plain_people(plain)


def test_no_customers_no_people(spark):
    assert customer_identities(spark.createDataFrame([], CUSTOMERS)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_export_holds_all_records_of_the_customers_alone(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    orders, lines = (read_table(spark, folder, t).collect() for t in ("store_orders", "basket_lines"))
    baskets = {l.order_id for l in lines}
    ids = sorted({o.customer_id for o in orders if o.order_id in baskets and o.customer_id})[:3] + [-5]
    found = jobs.customer_data_export(spark, folder, tuple(ids)).collect()
    own = {o.order_id: o.customer_id for o in orders if o.customer_id in ids}
    decoded = classify_messages(read_table(spark, folder, "order_messages")).select("seq", "customer_id").collect()
    expected = {(c.customer_id, "customers", c.customer_id, None) for c in read_table(spark, folder, "customers").collect()
                if c.customer_id in ids}
    expected |= {(c, "store_orders", o, None) for o, c in own.items()}
    expected |= {(own[l.order_id], "basket_lines", l.order_id, l.line_no) for l in lines if l.order_id in own}
    expected |= {(m.customer_id, "order_messages", m.seq, None) for m in decoded if m.customer_id in ids}
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:4]) for r in found)
    stored = {o.order_id: o for o in orders}
    for row in found:
        record = json.loads(row.record, parse_float=D)
        if row.source == "store_orders":
            order = stored[row.record_id].asDict()
            assert list(record) == list(order)
            assert {k: v for k, v in record.items() if k != "order_date"} == {k: v for k, v in order.items() if k != "order_date"}


def json_type(value) -> str:
    kinds = {str: "string", bool: "boolean", int: "integer", float: "fraction", type(None): "null", dict: "object", list: "array"}
    return kinds[type(value)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "made up"])
def test_profile_equals_plain_json_parsing(spark, data_dir, tables):
    if tables == "made up":
        payloads = ['{"a":2.0,"b":1,"c":1e2,"d":"2","e":null,"f":{"x":1},"g":[1],"h":true," a":-0,"\\u0041":5}', "[1]", "", None, "x",
                    '{"a":12345678901234567890,"b":12345678901234567890.0,"c":1e400,"d":""}', "{}", '{"a":1} {"b":2}']
        at = dt.datetime(2024, 1, 1)
        messages = spark.createDataFrame([(9 - k, 0, k, at, p) for k, p in enumerate(payloads)],
                                         "seq bigint, topic_partition int, msg_offset bigint, broker_ts timestamp, payload string")
        from orderlake.operators.schema_profile import topic_schema_profile
        found = topic_schema_profile(messages)
    else:
        messages = read_table(spark, f"{data_dir}/{tables}", "order_messages")
        found = jobs.topic_schema_profile(spark, f"{data_dir}/{tables}")
    seen = defaultdict(list)
    objects = classify_messages(messages).filter("reject_reason IS NULL OR reject_reason <> 'malformed'")
    for m in objects.orderBy("broker_ts", "topic_partition", "msg_offset").collect():
        value = json.loads(m.payload)
        for key in {*value, *ORDER_FIELDS}:
            seen[key, json_type(value[key]) if key in value else "missing"].append(m.seq)
    assert {tuple(r) for r in found.collect()} == {(*k, len(s), s[0], s[-1]) for k, s in seen.items()}


def test_offers_follow_the_taste_of_similar_customers(spark):
    rng = random.Random(4)
    catalog = spark.createDataFrame([(p, f"p{p}", D(1), None) for p in range(1, 202)], PRODUCTS)
    rows, own = [], defaultdict(set)
    for c in range(500):
        liked = rng.randrange(8)
        for _ in range(rng.randint(5, 9)):
            product = liked * 25 + rng.randint(1, 25)
            own[c + 3_000_000_000].add(product)
            rows.append((len(rows), c + 3_000_000_000, product, None, 1, None, None, dt.datetime(2024, 1, 1), None, None))
    rows += [(-p, 7, p, None, 1, None, None, dt.datetime(2024, 1, 1), None, None) for p in range(1, 199)]
    rows.append((-999, 8, 1, None, 1, None, None, dt.datetime(2024, 3, 1), None, None))
    offers = defaultdict(list)
    for r in sorted(recommend_by_taste(spark.createDataFrame(rows, ORDERS), catalog, dt.date(2024, 3, 1)).collect()):
        offers[r.customer_id].append(r)
    assert {r.product_id for r in offers.pop(7)} == {199, 200, 201}
    assert set(offers) == set(own)
    hits = 0
    for c, ranked in offers.items():
        assert [r.rank for r in ranked] == [1, 2, 3, 4, 5] and len({r.product_id for r in ranked} - own[c]) == 5
        assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:]))
        hits += sum((r.product_id - 1) // 25 == (min(own[c]) - 1) // 25 for r in ranked)
    assert hits >= 0.9 * 5 * len(own)


def test_offers_without_orders(spark):
    assert recommend_by_taste(spark.createDataFrame([], ORDERS), spark.createDataFrame([], PRODUCTS), dt.date(2024, 1, 1)).count() == 0


def division_cost(units, lengths):
    noise = sum((a - b) ** 2 for a, b in zip(units, units[1:])) / (len(units) - 1) / 2
    cost, at = 0.0, 0
    for length in lengths:
        part = units[at:at + length]
        cost += sum((x - sum(part) / length) ** 2 for x in part) + 3 * noise * math.log(len(units))
        at += length
    return cost


def divisions(n):
    if n < 8:
        return [[n]]
    return [[n], *[[k, *rest] for k in range(4, n - 3) for rest in divisions(n - k)]]


def test_levels_cost_as_little_as_the_best_of_all_divisions():
    rng = random.Random(8)
    for n in (1, 3, 7, 8, 13, 17):
        series = [[rng.choice([0, 9]) * (k > rng.randrange(n)) + rng.randrange(4) for k in range(n)] for _ in range(12)] + [[5] * n]
        for units, found in zip(series, split_levels(np.array(series, dtype=float))):
            lengths = [w for _, w, _ in found]
            assert sum(lengths) == n and (min(lengths) >= 4 or len(lengths) == 1)
            if n > 1:
                assert division_cost(units, lengths) == pytest.approx(min(division_cost(units, d) for d in divisions(n)))
        assert found == [(0, n, 5.0)]


def test_planted_shift_starts_a_stretch(spark):
    first = dt.datetime(2024, 1, 3)      # a Wednesday: the first whole week starts on the 8th
    rows = [(k, 1, 1, None, 2 if k < 75 else 9, None, None, first + dt.timedelta(days=k), None, None) for k in range(145)]
    rows.append((900, 1, 1, None, None, None, None, first, None, None))
    catalog = spark.createDataFrame([(1, "a", D(1), None), (2, "never sold", D(1), None)], PRODUCTS)
    found = [tuple(r) for r in product_sales_shifts(spark.createDataFrame(rows, ORDERS), catalog).orderBy("product_id", "start_week").collect()]
    assert found == [(1, dt.date(2024, 1, 8), 10, 14.0), (1, dt.date(2024, 3, 18), 10, 63.0), (2, dt.date(2024, 1, 8), 20, 0.0)]
    assert product_sales_shifts(spark.createDataFrame([], ORDERS), catalog).count() == 0

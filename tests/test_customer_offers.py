"""Prices in force, bundles, customer survival and range estimates against hand-worked and brute-force answers."""

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal as D

import pytest

from orderlake import jobs
from orderlake.operators import bundles, prices, sequences, summaries
from orderlake.plans.survival import customer_survival
from orderlake.schemas import BASKET_LINES, ORDERS, PRODUCTS
from orderlake.sources.tables import read_table


def orders_df(spark, rows):
    """Orders from (order_id, customer_id, product_id, price, order_date)."""
    return spark.createDataFrame(
        [(i, c, p, None, 1, x, x, at, None, None) for i, c, p, x, at in rows], ORDERS)


def test_price_in_force_takes_the_latest_five_before_the_purchase(spark):
    day = dt.datetime(2024, 1, 30)
    charged = [(k, 1, 7, D(x), day + dt.timedelta(days=k)) for k, x in enumerate([10, 10, 50, 10, 12, 12, 12])]
    charged += [(20, 1, 7, None, day), (21, 1, 8, D(3), day), (22, 1, 8, D(5), day), (23, 1, 7, D(99), dt.datetime(2025, 1, 1))]
    bought = [(0, 7, day), (1, 7, day + dt.timedelta(days=1)), (2, 7, day + dt.timedelta(days=3)), (3, 7, day + dt.timedelta(days=5)),
              (4, 7, dt.datetime(2024, 9, 9)), (5, 8, day), (6, 8, day + dt.timedelta(days=400)), (7, None, day), (8, 7, None), (9, 5, day)]
    found = prices.prices_in_force(orders_df(spark, charged), spark.createDataFrame(
        bought, "id int, product_id bigint, bought_at timestamp_ntz"))
    assert {r.id: r.price_in_force for r in found.collect()} == {
        0: None, 1: D(10), 2: D(10), 3: D(10), 4: D(12), 5: None, 6: D(3), 7: None, 8: None, 9: None}


def test_bundles_equal_full_enumeration(spark):
    rng = random.Random(5)
    baskets = {k: set(rng.choices(range(1, 9), weights=[9, 7, 5, 4, 3, 2, 1, 1], k=rng.randint(1, 6))) for k in range(80)}
    lines = [(order, n, p, 1, None) for order, own in baskets.items() for n, p in enumerate([*own, min(own), 99, None])]
    catalog = spark.createDataFrame([(p, f"p{p}", D(1), None) for p in range(1, 9)], PRODUCTS)
    found = {tuple(r.product_ids): r for r in bundles.product_bundles(
        spark.createDataFrame(lines, BASKET_LINES), catalog, 0.05, 3).collect()}
    held = Counter(s for own in baskets.values() for k in range(1, 7) for s in itertools.combinations(sorted(own), k))
    assert {s: r.baskets for s, r in found.items()} == {s: n for s, n in held.items() if len(s) > 1 and n >= 4}
    for s, row in found.items():
        chance = math.prod(held[(p,)] / 80 for p in s)
        assert row.support == held[s] / 80 and row.lift == pytest.approx(held[s] / 80 / chance)
    assert max(map(len, found)) >= 3


def test_no_baskets_no_bundles(spark):
    assert bundles.product_bundles(spark.createDataFrame([], BASKET_LINES), spark.createDataFrame([], PRODUCTS)).count() == 0


def test_purchase_patterns_equal_full_enumeration(spark):
    rng = random.Random(9)
    # Product k is of category k; product 4 has none and product 9 is not in the catalog.
    catalog = spark.createDataFrame([(k, f"p{k}", D(1), None if k == 4 else f"c{k}") for k in range(1, 5)], PRODUCTS)
    histories = {c: rng.choices([1, 1, 2, 3, 4, 9], k=rng.randint(1, 11)) for c in range(40)} | {1000: [1, 2, 3] * 12, None: [1, 2] * 9}
    rows = [(100 * n + k, c, p, D(1), dt.datetime(2024, 1, 1 + k // 2))      # two orders at the same moment
            for n, (c, own) in enumerate(histories.items()) for k, p in enumerate(own)]
    rng.shuffle(rows)
    followers = Counter()
    own = [[f"c{p}" for p in h if p < 4] for c, h in histories.items() if c is not None]
    for history in own:
        followers.update({s for k in range(1, 6) for s in itertools.combinations(history, k)})
    least = max(5, math.ceil(0.2 * sum(map(bool, own))))
    found = {tuple(r.pattern): (r.customers, r.likelihood) for r in sequences.next_purchase_patterns(
        orders_df(spark, rows), catalog, 0.2, 5).collect()}
    assert found == {s: (n, n / followers[s[:-1]]) for s, n in followers.items() if len(s) > 1 and n >= least}
    assert 2 < max(map(len, found)) < 6


def test_survival_of_four_customers(spark):
    first = dt.datetime(2023, 1, 1)
    # One lost after a single order, one lost after 10 days, one lost and one active after 400 days.
    seen = [(1, 0), (2, 0), (2, 10), (3, 0), (3, 400), (4, 300), (4, 700), (None, 5)]
    orders = orders_df(spark, [(k, c, 1, D(1), first + dt.timedelta(days=d)) for k, (c, d) in enumerate(seen)])
    found = [tuple(r) for r in customer_survival(orders, dt.date(2024, 12, 31)).collect()]
    assert found == [(0, 4, 1, 0, 0.75), (10, 3, 1, 0, 0.75 * (1 - 1 / 3)), (400, 2, 1, 1, 0.75 * (1 - 1 / 3) * 0.5)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_range_estimates_stay_within_their_errors(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    rng = random.Random(2)
    days = [dt.date(2020, 12, 1) + dt.timedelta(days=k) for k in range(1300)]
    ranges = [tuple(sorted(rng.choices(days, k=2))) for _ in range(25)] + [(days[100], days[100]), (days[9], days[3])]
    orders = [(r.order_date.date(), r.customer_id, r.total) for r in read_table(spark, folder, "store_orders").collect()]
    found = jobs.sales_range_estimates(spark, folder, ranges).collect()
    assert {(r.first_date, r.last_date) for r in found} == set(ranges)
    for row in found:
        own = [o for o in orders if row.first_date <= o[0] <= row.last_date]
        customers, totals = len({c for _, c, _ in own} - {None}), sorted(t for _, _, t in own if t is not None)
        assert row.orders == len(own)
        assert row.est_customers == customers if customers < 100 else abs(row.est_customers - customers) <= 0.05 * customers
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not totals:
                assert value is None
                continue
            ranks = [k + 1 for k, t in enumerate(totals) if t == value]
            assert min(abs(k - math.ceil(share * len(totals))) for k in ranks) <= max(1, 0.01 * len(totals))


def test_ranges_of_whole_months():
    ranges = summaries.month_ranges(dt.date(2021, 1, 1), dt.date(2024, 5, 31))
    assert len(ranges) == 861 and ranges[0] == (dt.date(2021, 1, 1), dt.date(2021, 1, 31))
    assert ranges[-1] == (dt.date(2024, 5, 1), dt.date(2024, 5, 31))

"""Eleven hand-built messages through dedup, rollup, the reports and the dashboard."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators.dedup import first_arrivals
from orderlake.operators.decode import accepted_messages
from orderlake.operators.pairs import product_pair_counts
from orderlake.operators.rollup import daily_deltas
from orderlake.plans import dashboard, reports
from orderlake.schemas import BASKET_LINES, ORDERS, PRODUCTS
from tests.messages import CATALOG, eleven_payloads, messages_df

D = Decimal
AS_OF = dt.date(2025, 2, 10)


@pytest.fixture(scope="module")
def accepted(spark):
    return accepted_messages(messages_df(spark, eleven_payloads())).cache()


@pytest.fixture(scope="module")
def orders(accepted):
    return first_arrivals(accepted).cache()


@pytest.fixture(scope="module")
def rollup(accepted):
    return daily_deltas(accepted).cache()


def rows(df, n=None):
    return [tuple(r) for r in df.collect()][:n]


def test_first_arrivals(orders):
    got = orders.collect()
    assert len(got) == 9
    assert 103 not in {r["customer_id"] for r in got}


def test_rollup_counts_every_message(rollup):
    got = {r["sales_date"]: (r["total_sales"], r["order_count"]) for r in rollup.collect()}
    assert len(got) == 10
    assert sum(v[1] for v in got.values()) == 11
    assert sum(v[0] for v in got.values()) == D("9849.77")
    assert got[dt.date(2024, 2, 10)] == (D("799.98"), 1)
    assert got[dt.date(2025, 2, 10)] == (D("1999.92"), 2)


def test_daily_sales_performance(orders):
    got = rows(reports.daily_sales_performance(orders))
    assert len(got) == 9 and all(r[2] == 1 for r in got)
    assert dt.date(2024, 2, 10) not in [r[0] for r in got]
    assert [r[1] for r in got if r[0] == AS_OF] == [D("999.96")]
    assert [r[0] for r in got] == sorted([r[0] for r in got], reverse=True)


def test_product_performance(orders):
    got = [(r[0], r[1], r[2], r[3], round(r[4], 2), r[5]) for r in rows(reports.product_performance(orders))]
    assert got == [(1, "Laptop", 2, D("2999.97"), 999.99, 3), (2, "Smartphone", 2, D("2799.96"), 699.99, 4),
                   (5, "Smartwatch", 2, D("1249.95"), 249.99, 5), (3, "Headphones", 2, D("599.96"), 149.99, 4),
                   (4, "Tablet", 1, D("399.99"), 399.99, 1)]


def test_top_customers(orders):
    got = [(r[0], r[1], r[2], round(r[3], 3)) for r in rows(reports.top_customers(orders))]
    assert got == [(101, 3, D("3449.94"), 1149.98), (102, 2, D("2349.96"), 1174.98),
                   (104, 2, D("1399.95"), 699.975), (106, 1, D("699.99"), 699.99), (105, 1, D("149.99"), 149.99)]


def test_hourly_sales(orders):
    assert rows(reports.hourly_sales(orders)) == [
        (0, D("949.98"), 2), (8, D("2449.95"), 2), (9, D("999.96"), 1), (12, D("399.99"), 1),
        (18, D("149.99"), 1), (23, D("3099.96"), 2)]


def test_payment_method_sales(orders):
    got = [(r[0], r[1], r[2], round(r[3], 6)) for r in rows(reports.payment_method_sales(orders))]
    assert got == [("Debit Card", 3, D("3199.95"), 1066.65), ("PayPal", 3, D("2599.94"), 866.646667),
                   ("Credit Card", 3, D("2249.94"), 749.98)]


@pytest.mark.parametrize("wrap,month13", [(True, 1), (False, 13)])
def test_customer_cohorts(orders, wrap, month13):
    d = dt.date
    assert rows(reports.customer_cohorts(orders, wrap_months=wrap)) == [
        (d(2024, 1, 1), d(2024, 1, 1), 0, 2, D("3549.93")), (d(2024, 1, 1), d(2024, 2, 1), 1, 1, D("249.99")),
        (d(2024, 1, 1), d(2025, 2, 1), month13, 1, D("1999.98")), (d(2024, 4, 1), d(2024, 4, 1), 0, 1, D("399.99")),
        (d(2024, 4, 1), d(2025, 2, 1), 10, 1, D("999.96")), (d(2025, 2, 1), d(2025, 2, 1), 0, 2, D("849.98"))]


def test_repeat_customer_rate(orders):
    assert rows(reports.repeat_customer_rate(orders)) == [(5, 3, 60.0)]


def test_monthly_sales_growth(orders):
    d = dt.date
    assert rows(reports.monthly_sales_growth(orders)) == [
        (d(2025, 2, 1), D("3849.92"), None, None), (d(2024, 4, 1), D("399.99"), None, None),
        (d(2024, 2, 1), D("249.99"), D("3549.93"), -92.96), (d(2024, 1, 1), D("3549.93"), None, None)]


def test_customer_lifetime_value(orders):
    [(avg_clv, projected)] = rows(reports.customer_lifetime_value(orders))
    assert round(avg_clv, 2) == 2424.95 and round(projected, 2) == 2433.58


def test_dashboard(orders, rollup):
    assert rows(dashboard.total_sales(orders)) == [(D("8049.83"),)]
    assert rows(dashboard.today_sales(rollup, AS_OF)) == [(D("1999.92"), 2)]
    assert rows(dashboard.top_products(orders)) == [
        ("Laptop", 3, D("2999.97")), ("Smartphone", 4, D("2799.96")), ("Smartwatch", 5, D("1249.95")),
        ("Headphones", 4, D("599.96")), ("Tablet", 1, D("399.99"))]
    assert rows(dashboard.sales_trend(rollup, AS_OF)) == [
        (dt.date(2025, 2, 3), D("1999.98"), 1), (dt.date(2025, 2, 10), D("1999.92"), 2),
        (dt.date(2025, 2, 11), D("699.99"), 1)]
    [snap] = dashboard.dashboard_snapshot(orders, rollup, AS_OF).collect()
    assert snap["total_sales"] == 8049.83 and snap["today_sales"] == 1999.92 and snap["today_orders"] == 2
    assert [tuple(p) for p in snap["top_products"]][0] == ("Laptop", 3, 2999.97)
    assert [tuple(t) for t in snap["sales_trend"]] == [
        ("2025-02-03", 1999.98, 1), ("2025-02-10", 1999.92, 2), ("2025-02-11", 699.99, 1)]
    [doc] = dashboard.snapshot_json(dashboard.dashboard_snapshot(orders, rollup, AS_OF)).collect()
    assert doc[0].startswith('{"total_sales":8049.83,"today_sales":1999.92,"today_orders":2,"top_products":[')


def test_empty_inputs(spark):
    orders = spark.createDataFrame([], ORDERS)
    rollup = daily_deltas(orders)
    assert rows(reports.repeat_customer_rate(orders)) == [(0, None, None)]
    assert rows(reports.customer_lifetime_value(orders)) == [(None, None)]
    assert rows(dashboard.total_sales(orders)) == [(D("0.00"),)]
    assert rows(dashboard.today_sales(rollup, AS_OF)) == [(D("0.00"), 0)]
    [snap] = dashboard.dashboard_snapshot(orders, rollup, AS_OF).collect()
    assert tuple(snap) == (0.0, 0.0, 0, [], [])
    assert reports.daily_sales_performance(orders).count() == 0


def _orders(spark, rows_):
    # Made-up stored orders for the test: (order_id, customer_id, total, day of January 2024).
    full = [(oid, cid, 1, "Laptop", 1, D("1.00"), total, dt.datetime(2024, 1, day), "PayPal", "1 Main St")
            for oid, cid, total, day in rows_]
    return spark.createDataFrame(full, ORDERS)


def test_ties_and_nulls_in_top_customers(spark):
    # Two customers tie: the lower id wins; a customer with only NULL totals sorts first.
    orders = _orders(spark, [(1, 7, D("5.00"), 1), (2, 3, D("5.00"), 2), (3, 9, None, 3)])
    assert [r[0] for r in rows(reports.top_customers(orders, 2))] == [9, 3]


def test_null_customers(spark):
    # Two NULL-customer orders form one repeat customer, and drop out of the cohorts.
    orders = _orders(spark, [(1, None, D("5.00"), 1), (2, None, D("6.00"), 2), (3, 4, D("1.00"), 3)])
    assert rows(reports.repeat_customer_rate(orders)) == [(2, 1, 50.0)]
    assert [r[3] for r in rows(reports.customer_cohorts(orders))] == [1]


def test_growth_after_zero_month(spark):
    d = dt.datetime
    orders = spark.createDataFrame(
        [(1, 1, 1, "Laptop", 1, D("0.00"), D("0.00"), d(2024, 1, 5), "PayPal", "x"),
         (2, 1, 1, "Laptop", 1, D("10.00"), D("10.00"), d(2024, 2, 5), "PayPal", "x")], ORDERS)
    got = rows(reports.monthly_sales_growth(orders))
    assert got[0][3] is None and got[0][2] == D("0.00")


def test_product_pairs(spark):
    # Made-up baskets: a repeated line (order 3) and a product missing from the catalog (99).
    baskets = {1: [1, 2, 3], 2: [1, 2], 3: [2, 3, 3], 4: [5], 5: [1, 99]}
    lines = [(o, i + 1, p, 1, D("1.00")) for o, ps in baskets.items() for i, p in enumerate(ps)]
    basket_lines = spark.createDataFrame(lines, BASKET_LINES)
    products = spark.createDataFrame([(k, n, D(str(p)), "Electronics") for k, (n, p) in CATALOG.items()], PRODUCTS)
    assert rows(reports.product_pairs(basket_lines, products)) == [
        ("Smartphone", "Headphones", 3), ("Laptop", "Smartphone", 2), ("Laptop", "Headphones", 1)]
    assert sorted(rows(product_pair_counts(basket_lines, products))) == [(1, 2, 2), (1, 3, 1), (2, 3, 2)]


def test_insert_orders_keeps_first_arrival_and_existing_rows(spark, accepted):
    from orderlake.operators.dedup import insert_orders
    from orderlake.schemas import ORDER_FIELDS

    existing = first_arrivals(accepted.filter("seq <= 2")).select(*ORDER_FIELDS)
    added = insert_orders(existing, accepted)
    got = {r["order_id"]: r for r in added.collect()}
    assert sorted(got) == [1003, 1004, 1005, 1006, 1007, 1008, 1009]
    assert got[1007]["total"] == D("999.96")
    # Idempotent: inserting the same messages again adds nothing.
    assert insert_orders(existing.unionByName(added), accepted).count() == 0


def test_upsert_daily_sales_is_independent_of_batching(spark, accepted, rollup):
    from orderlake.operators.rollup import upsert_daily_sales
    from orderlake.schemas import DAILY_ROLLUP

    state = spark.createDataFrame([], DAILY_ROLLUP)
    for lo, hi in ((1, 4), (5, 9), (10, 11)):
        state = upsert_daily_sales(state, accepted.filter(f"seq between {lo} and {hi}"))
    assert sorted(rows(state)) == sorted(rows(rollup))


def test_repeat_purchase_intervals(spark):
    from orderlake.plans.customers import repeat_purchase_intervals

    d = dt.datetime
    # Made-up orders: customer 1 orders three times on one day, then 23 h 59 min later across
    # midnight, then exactly 24 h later; customer 2 once; NULL customers are left out.
    rows = [(1, 1, d(2024, 1, 1, 8)), (2, 1, d(2024, 1, 1, 9)), (3, 1, d(2024, 1, 1, 9)),
            (4, 1, d(2024, 1, 2, 8, 59)), (5, 1, d(2024, 1, 3, 8, 59)), (6, 2, d(2024, 1, 5)),
            (7, None, d(2024, 1, 1)), (8, None, d(2024, 1, 9))]
    orders = spark.createDataFrame(
        [(o, c, 1, "Laptop", 1, D("1.00"), D("1.00"), t, "PayPal", "x") for o, c, t in rows], ORDERS)
    assert sorted(rows_(repeat_purchase_intervals(orders))) == [(0, 3), (1, 1)]


def rows_(df):
    return [tuple(r) for r in df.collect()]


def test_customer_order_gaps(spark):
    from orderlake.plans.customers import customer_order_gaps

    d = dt.datetime
    # Made-up orders: customer 1 has gaps of 0, 0, 2 and 10 days; customer 2 a single order.
    rows = [(1, 1, d(2024, 1, 1, 8)), (2, 1, d(2024, 1, 1, 9)), (3, 1, d(2024, 1, 1, 10)),
            (4, 1, d(2024, 1, 3, 10)), (5, 1, d(2024, 1, 13, 10)), (6, 2, d(2024, 1, 5))]
    orders = spark.createDataFrame(
        [(o, c, 1, "Laptop", 1, D("1.00"), D("1.00"), t, "PayPal", "x") for o, c, t in rows], ORDERS)
    assert rows_(customer_order_gaps(orders)) == [(1, 4, 1.0, 10)]

"""Customer jobs on a handful of orders, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlake.operators.accounts import erase_accounts, erase_from_orders, register_customers
from orderlake.operators.bursts import order_bursts
from orderlake.operators.recommend import recommend_products
from orderlake.plans import customers as plans
from orderlake.plans.scores import customer_rfm_scores
from orderlake.schemas import BASKET_LINES, CUSTOMERS, ORDERS, PRODUCTS

T1, T2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 9, 59)
T3, T4 = dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 2, 3, 8)


def order(order_id, customer, product, total, when):
    return order_id, customer, product, "name", 1, D("10.00"), total, when, "Credit Card", "1 Main St"


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([order(1, 1, 1, D("20.00"), T1), order(2, 1, 2, D("45.00"), T2),
                                  order(3, None, 1, None, T3), order(4, 2, 9, D("5.00"), T4)], ORDERS)


@pytest.fixture(scope="module")
def accounts(spark):
    # Made-up accounts: 1 and 3 share an address but for case and spaces.
    return spark.createDataFrame([(1, "Ann", " A@shop.example", dt.date(2023, 12, 31)),
                                  (3, "Bo", "a@Shop.example ", None), (4, None, None, None)], CUSTOMERS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_order_summary(orders):
    assert rows(plans.customer_order_summary(orders)) == [
        (1, 2, D("65.00"), 32.5, T1, T2, 0), (2, 1, D("5.00"), 5.0, T4, T4, 0), (None, 1, None, None, T3, T3, 0)]


def test_profiles(orders, accounts):
    assert [r[:1] + r[4:] for r in rows(plans.customer_profiles(accounts, orders))] == [
        (1, 2, D("65.00"), T1, T2), (3, 0, None, None, None), (4, 0, None, None, None)]


def test_cohorts_by_join_month(orders, accounts):
    assert rows(plans.cohorts_by_join_month(orders, accounts)) == [
        (dt.date(2023, 12, 1), dt.date(2024, 1, 1), 1, 1, D("65.00"))]


def test_new_vs_returning(orders):
    assert rows(plans.new_vs_returning_daily(orders)) == [
        (T1.date(), 1, 0, 0), (T2.date(), 0, 1, 1), (T4.date(), 1, 0, 0)]


def test_shared_emails(accounts):
    assert rows(plans.customer_email_duplicates(accounts)) == [("a@shop.example", [1, 3], 2)]


def test_rfm_scores(orders):
    assert rows(customer_rfm_scores(orders, "2024-02-04")) == [
        (1, 33, 2, D("65.00"), 1, 3, 3), (2, 1, 1, D("5.00"), 3, 1, 1)]


def test_recommendations_leave_out_what_the_customer_has(spark, orders):
    lines = [(10, 2), (10, 4), (11, 2), (11, 4), (11, 4), (12, 2), (12, 5), (1, 3), (1, 2)]
    basket_lines = spark.createDataFrame([(o, i, p, 1, None) for i, (o, p) in enumerate(lines)], BASKET_LINES)
    products = spark.createDataFrame([(i, f"p{i}", None, None) for i in range(1, 6)], PRODUCTS)
    assert rows(recommend_products(orders, basket_lines, products)) == [(1, 1, 4, "p4", 2, 2), (1, 2, 5, "p5", 2, 1)]


def test_account_load_is_repeatable(orders, accounts):
    loaded = register_customers(accounts, orders)
    assert rows(loaded) == rows(accounts)[:1] + [(2, None, None, T4.date())] + rows(accounts)[1:]
    assert rows(register_customers(loaded, orders)) == rows(loaded)


def test_erasure(orders, accounts):
    kept = rows(erase_from_orders(orders, [1, 99]))
    assert [(r[0], r[1], r[6], r[9]) for r in kept] == [
        (1, None, D("20.00"), None), (2, None, D("45.00"), None), (3, None, None, "1 Main St"), (4, 2, D("5.00"), "1 Main St")]
    assert [r[0] for r in rows(erase_accounts(accounts, [1, 99]))] == [3, 4]


def test_burst_ends_at_a_full_gap(spark):
    second = dt.timedelta(seconds=1)
    times = [T1, T1 + 3599 * second, T1 + 7198 * second, T1 + 10798 * second]
    found = order_bursts(spark.createDataFrame([order(i, 7, 1, None, t) for i, t in enumerate(times)], ORDERS))
    assert rows(found) == [(7, times[0], times[2], 3, None)]

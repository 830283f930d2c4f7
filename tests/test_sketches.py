"""Approximate counts and percentiles against exact answers computed from the same tables."""

import math

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions.time import calendar_date
from orderlake.operators.sketches import approx_distinct
from orderlake.plans.reports import customer_cohorts
from orderlake.sources.tables import read_table


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_distinct_customers(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    orders = read_table(spark, folder, "store_orders")
    exact = {r[0]: (r[1], r[2]) for r in orders.groupBy(calendar_date("order_date"))
             .agg(F.count(F.lit(1)), F.count_distinct("customer_id")).collect()}
    got = jobs.approx_daily_distinct_customers(spark, folder).collect()
    assert len(got) == len(exact)
    for day, n, est in got:
        assert n == exact[day][0]
        assert _within(est, exact[day][1])


def test_sketch_is_exact_for_small_sets_and_close_for_large(spark):
    counts = [1, 7, 99, 350, 5_000, 60_000]
    df = spark.range(sum(counts)).select(
        F.when(F.col("id") < counts[0], 0)
        .otherwise(F.expr("CASE " + " ".join(
            f"WHEN id < {sum(counts[:i + 1])} THEN {i}" for i in range(1, len(counts))) + " END")).alias("g"),
        (F.col("id") * 7919).alias("v"))
    got = dict(df.groupBy("g").agg(approx_distinct("v")).collect())
    for i, n in enumerate(counts):
        assert _within(got[i], n), (n, got[i])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cohort_customers(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    exact = {(r[0], r[1]): r for r in customer_cohorts(read_table(spark, folder, "store_orders"),
                                                       wrap_months=False).collect()}
    got = jobs.approx_cohort_customers(spark, folder).collect()
    assert len(got) == len(exact)
    for cohort, month, number, est, revenue in got:
        e = exact[(cohort, month)]
        assert number == e[2] and revenue == e[4]
        assert _within(est, e[3])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_order_value_percentiles(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    orders = read_table(spark, folder, "store_orders").filter(F.col("total").isNotNull())
    by_month = {}
    for month, total in orders.select(F.trunc(F.col("order_date").cast("date"), "month"), "total").collect():
        by_month.setdefault(month, []).append(total)
    got = jobs.approx_order_value_percentiles(spark, folder).collect()
    assert len(got) == len(by_month)
    for month, n, p50, p90, p99 in got:
        values = sorted(by_month[month])
        assert n == len(values) and p50 <= p90 <= p99
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack

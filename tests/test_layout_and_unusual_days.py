"""Clustered order files and days of unusual sales."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans.clustering import FILE_NO, cluster_order_table, read_clustered_table
from orderlake.plans.unusual_days import unusual_sales_days
from orderlake.schemas import ORDERS
from orderlake.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clustered_table_keeps_every_row_and_few_files_cover_an_id(spark, data_dir, tables):
    orders = read_table(spark, f"{data_dir}/{tables}", "store_orders")
    clustered = jobs.cluster_order_facts(spark, f"{data_dir}/{tables}").cache()
    back = clustered.drop(FILE_NO)
    assert back.columns == orders.columns
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    files = clustered.groupBy(FILE_NO).agg(F.count("*").alias("rows"), *[
        f(c).alias(f"{name}_{c}") for c in ("product_id", "customer_id") for name, f in (("low", F.min), ("high", F.max))]).collect()
    assert all(1 <= f[FILE_NO] <= 64 for f in files)
    if tables == "odd":
        return
    assert len(files) >= 48 and max(f["rows"] for f in files) <= 3 * sum(f["rows"] for f in files) / len(files)
    for column in ("product_id", "customer_id"):
        ids = [r[0] for r in clustered.select(column).filter(f"{column} is not null").distinct().collect()]
        covering = sum(f[f"low_{column}"] <= i <= f[f"high_{column}"] for i in ids for f in files
                       if f[f"low_{column}"] is not None)
        assert covering / len(ids) <= len(files) / 3, column


@pytest.mark.parametrize("files", [1, 64])
def test_empty_table_is_clustered(spark, scratch, files):
    cluster_order_table(spark.createDataFrame([], ORDERS), f"{scratch}/empty{files}", files)
    assert read_clustered_table(spark, f"{scratch}/empty{files}").count() == 0


def test_planted_days_stand_out(spark):
    first = dt.datetime(2024, 1, 1, 12)
    # Weekends sell twice as much; sales wobble by up to 4.  Day 70 sells far more, and day 80 nothing.
    amount = lambda d: 500 if d == 70 else (200 if d % 7 >= 5 else 100) + d * 3 % 5
    rows = [(d, 1, 1, None, 1, None, D(amount(d)), first + dt.timedelta(days=d), None, None) for d in range(100) if d != 80]
    rows.append((200, 1, 1, None, 1, None, None, first, None, None))
    found = unusual_sales_days(spark.createDataFrame(rows, ORDERS)).collect()
    assert [r.sales_date for r in found] == [(first + dt.timedelta(days=d)).date() for d in range(56, 100)]
    assert [(r.sales_date - first.date()).days for r in found if r.unusual] == [70, 80]
    assert unusual_sales_days(spark.createDataFrame([], ORDERS)).count() == 0


def test_any_change_is_unusual_after_constant_sales(spark):
    first = dt.datetime(2024, 1, 1)
    rows = [(d, 1, 1, None, 1, None, D(10 + (d == 57)), first + dt.timedelta(days=d), None, None) for d in range(58)]
    assert [(r.spread, r.score, r.unusual) for r in unusual_sales_days(spark.createDataFrame(rows, ORDERS)).collect()] == [
        (0.0, None, False), (0.0, None, True)]

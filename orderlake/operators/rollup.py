"""The daily sales rollup: one row per order date with a running sum and count.

The rollup adds totals with ``+``: a single NULL total makes that date's
sum NULL from then on, while the count keeps rising.  Deltas are combined
map-side before the shuffle, and merging is associative, so the result is
the same for any split of the input into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import row_count, strict_money_sum
from orderlake.functions.time import calendar_date
from orderlake.schemas import MONEY_SUM


def daily_deltas(orders: DataFrame) -> DataFrame:
    """Per calendar date of ``order_date``: strict sum of totals and row count."""
    return (orders.groupBy(calendar_date("order_date").alias("sales_date"))
            .agg(strict_money_sum("total").alias("total_sales"),
                 row_count().alias("order_count")))


def merge_rollup(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to ``existing`` (both sales_date, total_sales, order_count).

    Dates without deltas keep their row unchanged; new dates are created.
    """
    cols = ["sales_date", "total_sales", "order_count"]
    both = existing.select(*cols).unionByName(deltas.select(*cols))
    poisoned = F.max(F.col("total_sales").isNull().cast("int")) == 1
    return (both.groupBy("sales_date")
            .agg(F.when(~poisoned, F.sum("total_sales")).cast(MONEY_SUM).alias("total_sales"),
                 F.sum("order_count").cast("bigint").alias("order_count")))


def upsert_daily_sales(existing: DataFrame, orders: DataFrame) -> DataFrame:
    """The rollup after adding each order row's total, and 1, to its order date."""
    return merge_rollup(existing, daily_deltas(orders))


def rebuild_daily_rollup(orders: DataFrame) -> DataFrame:
    """The rollup restated from stored orders, each order counted once."""
    return daily_deltas(orders)


def running_rollup(stored: DataFrame) -> DataFrame:
    """A stored rollup in the form that orders can be added to and taken from again:
    NULL totals are counted beside the sum of the others."""
    return stored.select("sales_date", F.coalesce("total_sales", F.lit(0)).cast(MONEY_SUM).alias("known_sales"),
                         F.col("total_sales").isNull().cast("bigint").alias("null_totals"), "order_count",
                         F.lit(True).alias("stored"))


def add_to_running_rollup(running: DataFrame, changes: DataFrame) -> DataFrame:
    """The running rollup after order rows that enter (``sign`` 1) or leave (-1).

    A date that only left orders had brought is gone again; stored dates stay.
    """
    sign = F.col("sign").cast("bigint")
    deltas = (changes.groupBy(calendar_date("order_date").alias("sales_date"))
              .agg(F.coalesce(F.sum(F.col("sign") * F.col("total")), F.lit(0)).cast(MONEY_SUM).alias("known_sales"),
                   F.sum(F.when(F.col("total").isNull(), sign).otherwise(0)).alias("null_totals"),
                   F.sum(sign).alias("order_count"), F.lit(False).alias("stored")))
    return (running.unionByName(deltas).groupBy("sales_date")
            .agg(F.sum("known_sales").cast(MONEY_SUM).alias("known_sales"), F.sum("null_totals").alias("null_totals"),
                 F.sum("order_count").alias("order_count"), F.bool_or("stored").alias("stored"))
            .filter(F.col("stored") | (F.col("order_count") > 0)))


def rollup_from_running(running: DataFrame) -> DataFrame:
    """(sales_date, total_sales, order_count) of a running rollup."""
    return running.select("sales_date", F.when(F.col("null_totals") == 0, F.col("known_sales")).alias("total_sales"),
                          "order_count")

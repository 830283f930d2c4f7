"""Approximate distinct counts and percentiles for very large histories.

Distinct customers are counted with mergeable HLL sketches (Apache
DataSketches via ``hll_sketch_agg``): partial sketches are built map-side
and merged after the shuffle, so memory per group is bounded by the sketch
size (2^lg_k registers) however many customers a group has.  Below a few
hundred distinct values a sketch still holds its exact coupon list, so
small counts come out exact.  With lg_k = 14 the relative standard error
is about 0.8%.

Percentiles use Spark's Greenwald-Khanna ``percentile_approx``; with the
default accuracy of 10 000 the rank error is at most 0.01% of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, row_count
from orderlake.functions.time import calendar_date, month_start, months_between_starts
from orderlake.plans.reports import customer_months

DEFAULT_LG_K = 14


def approx_distinct(c: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_distinct_customers(orders: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per calendar date: exact order count and estimated distinct buying customers."""
    return (orders.groupBy(calendar_date("order_date").alias("order_date"))
            .agg(row_count().alias("orders"),
                 approx_distinct("customer_id", lg_k).alias("est_customers")))


def approx_cohort_customers(orders: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """The elapsed-month cohort table with sketched distinct customers and exact revenue."""
    return (customer_months(orders)
            .groupBy("cohort_month", "order_month")
            .agg(approx_distinct("customer_id", lg_k).alias("est_customers"),
                 money_sum("revenue").alias("revenue"))
            .select("cohort_month", "order_month",
                    months_between_starts("cohort_month", "order_month").alias("month_number"),
                    "est_customers", "revenue"))


def approx_order_value_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month with totals: exact count of totals and approximate median, p90 and p99."""
    qs = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (orders.filter(F.col("total").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(row_count().alias("orders"), qs.alias("q"))
            .select("month", "orders",
                    F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(10,2)").alias("p99")))

"""Stored daily order summaries that answer questions about any date range.

A day's summary holds its order count, a sketch of its customers (HyperLogLog) and a sketch
of its order totals (KLL, in cents).  Sketches merge, so a range needs only its days'
summaries, never the orders.  A sketch stays below a fixed size however many orders a day has.

With 2^14 registers a customer count is off by about 0.8 percent, and a few hundred customers
are counted exactly.  With ``k`` = 4096 a percentile's rank is off by about 0.1 percent, and up to
``k`` totals are ranked exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.time import calendar_date, month_start
from orderlake.operators.joins import maybe_broadcast
from orderlake.operators.sketches import DEFAULT_LG_K
from orderlake.schemas import MONEY

TOTALS_K = 4096


def daily_summaries(orders: DataFrame) -> DataFrame:
    """One row per calendar date with orders: ``day``, ``orders``, ``n_totals`` and the two sketches."""
    cents = (F.col("total") * 100).cast("bigint")
    return (orders.groupBy(calendar_date("order_date").alias("day"))
            .agg(F.count("*").alias("orders"), F.count("total").alias("n_totals"),
                 F.hll_sketch_agg("customer_id", DEFAULT_LG_K).alias("customers"),
                 F.kll_sketch_agg_bigint(cents, F.lit(TOTALS_K)).alias("totals")))


def _merged(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("n_totals").alias("n_totals"),
        F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_bigint("totals").alias("totals"))


def range_estimates(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Orders, distinct customers and order-value percentiles of each range (``first_date``, ``last_date``, both included).

    Summaries are merged by month once; a range takes its whole months and then the single
    days at its ends.  Ranges without orders have a count of zero and no percentiles.
    """
    days = summaries.withColumn("piece", F.struct(F.lit("day").alias("span"), F.col("day").alias("start")))
    months = _merged(summaries, month_start("day").alias("start")).withColumn("piece", F.struct(F.lit("month").alias("span"), "start"))
    columns = ["piece", "orders", "n_totals", "customers", "totals"]
    pieces = days.select(*columns).unionByName(months.select(*columns))

    def piece(day: Column) -> Column:
        month = F.trunc(day, "month")
        whole = (month >= F.col("first_date")) & (F.last_day(day) <= F.col("last_date"))
        return F.struct(F.when(whole, "month").otherwise("day").alias("span"), F.when(whole, month).otherwise(day).alias("start"))

    ranges = ranges.select("first_date", "last_date").distinct()
    parts = ranges.filter("first_date <= last_date").select("first_date", "last_date", F.explode(F.array_distinct(
        F.transform(F.sequence("first_date", "last_date"), piece))).alias("piece"))
    found = _merged(parts.join(maybe_broadcast(pieces), "piece"), "first_date", "last_date")

    def percentile(share: float) -> Column:
        value = F.when(F.col("n_totals") > 0, F.kll_sketch_get_quantile_bigint("totals", F.lit(share)))
        return (value.cast("decimal(20,0)") / 100).cast(MONEY)

    return ranges.join(found, ["first_date", "last_date"], "left").select(
        "first_date", "last_date", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("est_customers"),
        percentile(0.5).alias("p50"), percentile(0.9).alias("p90"), percentile(0.99).alias("p99"))


def month_ranges(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every range from the first day of a month to the last day of the same or a later month, within the months given."""
    months = [dt.date(k // 12, k % 12 + 1, 1)
              for k in range(first.year * 12 + first.month - 1, last.year * 12 + last.month + 1)]
    ends = [month - dt.timedelta(days=1) for month in months[1:]]
    return [(start, end) for start in months for end in ends if start < end]

"""Days whose sales are far from what their weekday and the weeks before lead one to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.time import calendar_date

WEEKS = 8


def _middle(values: Column, size: int) -> Column:
    """Sum of the two middle ones of an even number of values: twice their median, exact for whole numbers."""
    ordered = F.array_sort(values)
    return ordered[size // 2 - 1] + ordered[size // 2]


def unusual_sales_days(orders: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Each day's sales beside the median of its weekday in the eight weeks before, and whether they are unusual.

    ``spread`` is the median distance of those 56 days from the median of their own weekday, so neither
    the weekly rhythm nor a few odd days widen it.  A day is unusual if it lies more than ``threshold``
    spreads from what was expected, or at all where the spread is zero.  Days without orders count as zero
    sales.  Only earlier days matter, so later orders never change a row.

    The orders are summed per day first; the window runs over one row per calendar day.
    """
    days = 7 * WEEKS
    sums = orders.groupBy(calendar_date("order_date").alias("sales_date")).agg(F.sum("total").alias("sales"))
    span = sums.agg(F.min("sales_date").alias("first"), F.max("sales_date").alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("sales_date"))
    sales = F.coalesce("sales", F.lit(0)).cast("decimal(20,2)")
    earlier = Window.orderBy("sales_date").rowsBetween(-days, -1)
    # Whole cents, so that equal days have a distance of exactly zero.
    daily = (calendar.join(sums, "sales_date", "left")
             .select("sales_date", sales.alias("sales"), (sales * 100).cast("long").alias("cents"))
             .withColumn("before", F.collect_list("cents").over(earlier)).filter(F.size("before") == days))
    weekdays = F.array(*[_middle(F.array(*[F.col("before")[7 * week + day] for week in range(WEEKS)]), WEEKS) for day in range(7)])
    distances = F.transform("before", lambda cents, at: F.abs(2 * cents - F.col("weekdays")[at % 7]))
    measured = (daily.withColumn("weekdays", weekdays).withColumn("middle_distances", _middle(distances, days))
                .withColumn("expected", F.col("weekdays")[0]))
    away = 2 * (2 * F.col("cents") - F.col("expected"))
    score = F.try_divide(away.cast("double"), F.col("middle_distances").cast("double"))
    return measured.select(
        "sales_date", "sales", (F.col("expected") / 200).alias("expected_sales"), (F.col("middle_distances") / 400).alias("spread"),
        score.alias("score"), F.coalesce(F.abs(score) > threshold, away != 0).alias("unusual"))

"""Runs of orders that one customer places in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, row_count
from orderlake.functions.time import wall_clock_micros


def order_bursts(orders: DataFrame, gap_minutes: int = 60, min_orders: int = 3) -> DataFrame:
    """Longest runs of at least ``min_orders`` orders, each less than ``gap_minutes`` after the one before.

    Orders in one time slot as long as the gap always belong together, so they are summed per customer and slot
    first; the window then runs over a customer's active slots, and a busy account stays small.
    """
    slot = F.floor(wall_clock_micros("order_date") / (gap_minutes * 60_000_000))
    slots = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", slot.alias("slot"))
             .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"), row_count().alias("orders"),
                  F.sum("total").alias("total")))
    in_time = Window.partitionBy("customer_id").orderBy("slot")
    apart = F.col("first") >= F.lag("last").over(in_time) + F.make_dt_interval(mins=F.lit(gap_minutes))
    return (slots.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("burst", F.sum("apart").over(in_time))
            .groupBy("customer_id", "burst")
            .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
                 F.sum("orders").alias("orders"), money_sum("total").alias("total_spent"))
            .filter(F.col("orders") >= min_orders).drop("burst"))

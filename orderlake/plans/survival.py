"""How long customers stay, without counting those who are still active as lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.time import calendar_date, whole_days_between


def customer_survival(orders: DataFrame, as_of: dt.date, quiet_days: int = 180) -> DataFrame:
    """The Kaplan-Meier estimate of the share of customers who stay longer than each number of days.

    A customer's stay runs from the first to the latest order.  Customers without an order in the
    last ``quiet_days`` days before ``as_of`` are lost; the others leave the estimate when their stay so
    far ends.  The last step works on one row per distinct stay, so its size follows the calendar.
    """
    stays = (orders.filter("customer_id is not null").groupBy("customer_id")
             .agg(F.min("order_date").alias("first"), F.max("order_date").alias("latest"))
             .select(whole_days_between("first", "latest").alias("stay_days"),
                     (F.date_diff(F.lit(as_of), calendar_date("latest")) > quiet_days).alias("is_lost"))
             .groupBy("stay_days").agg(F.count_if("is_lost").alias("lost"), F.count_if(~F.col("is_lost")).alias("still_active")))
    longer = Window.orderBy(F.desc("stay_days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("stay_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = stays.withColumn("at_risk", F.sum(F.col("lost") + F.col("still_active")).over(longer))
    return (at_risk.withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(so_far))
            .select("stay_days", "at_risk", "lost", "still_active", "survival").orderBy("stay_days"))

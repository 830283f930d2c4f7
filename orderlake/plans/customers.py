"""Customer-level plans: order summaries, profiles, cohorts and account hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import mean_as_double, money_sum, row_count
from orderlake.functions.time import (calendar_date, month_start,
                                      months_between_starts, whole_days_between)
from orderlake.plans.reports import customer_cohorts


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer (NULL is one group): count, spend, mean, first and last order, tenure in whole days."""
    return (orders.groupBy("customer_id")
            .agg(row_count().alias("order_count"),
                 money_sum("total").alias("total_spent"),
                 mean_as_double("total").alias("avg_order_value"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
            .withColumn("tenure_days", whole_days_between("first_order_date", "last_order_date")))


def customer_profiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every account with its order statistics; accounts without orders get 0 / NULL.

    Orders are aggregated per customer before the join, so the join is one
    row per side per customer and a busy account does not skew it.
    """
    stats = (orders.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(row_count().alias("order_count"),
                  money_sum("total").alias("total_spent"),
                  F.min("order_date").alias("first_order_date"),
                  F.max("order_date").alias("last_order_date")))
    return (customers.select("customer_id", "customer_name", "email", "join_date")
            .join(stats, "customer_id", "left")
            .select("customer_id", "customer_name", "email", "join_date",
                    F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
                    "total_spent", "first_order_date", "last_order_date"))


def cohorts_by_join_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers and revenue per (sign-up month, order month), from the
    accounts' join dates; months_since_join is negative for orders before sign-up."""
    per_month = (orders.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", month_start("order_date").alias("order_month"))
                 .agg(F.sum("total").alias("revenue")))
    joined = (customers.filter(F.col("join_date").isNotNull())
              .select("customer_id", month_start("join_date").alias("join_month")))
    return (per_month.join(joined, "customer_id")
            .groupBy("join_month", "order_month")
            .agg(row_count().alias("customers"), money_sum("revenue").alias("revenue"))
            .select("join_month", "order_month",
                    months_between_starts("join_month", "order_month").alias("months_since_join"),
                    "customers", "revenue"))


def cohort_retention_rates(orders: DataFrame) -> DataFrame:
    """Share of each first-order cohort still buying at each elapsed month."""
    cohorts = customer_cohorts(orders, wrap_months=False)
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return (cohorts.select("cohort_month", "month_number", "customers")
            .withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers").cast("double") / F.col("cohort_size")))


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Per day: customers' first orders, their repeat orders, and orders with no customer.

    A customer's first order is the earliest (order_date, order_id).  Orders
    are reduced once to (customer, day) rows with a count and the day's
    earliest order, combined map-side so a busy account is folded before it
    moves; a window over each customer's days (at most one row per day)
    marks the day of the first order; a final per-day sum splits the counts.
    """
    per_customer_day = (orders
                        .groupBy("customer_id", calendar_date("order_date").alias("order_date"))
                        .agg(row_count().alias("n"), F.min(F.struct("order_date", "order_id")).alias("earliest")))
    known = F.col("customer_id").isNotNull()
    is_first_day = known & (F.col("earliest") == F.min("earliest").over(Window.partitionBy("customer_id")))
    return (per_customer_day
            .withColumn("_first_day", is_first_day)
            .groupBy("order_date")
            .agg(F.sum(F.when(F.col("_first_day"), 1).otherwise(0)).cast("bigint").alias("first_orders"),
                 F.sum(F.when(known, F.col("n")).otherwise(0)).cast("bigint").alias("_known"),
                 F.sum(F.when(~known, F.col("n")).otherwise(0)).cast("bigint").alias("unknown_orders"))
            .select("order_date", "first_orders",
                    (F.col("_known") - F.col("first_orders")).alias("repeat_orders"), "unknown_orders"))


def _gap_weights(orders: DataFrame) -> DataFrame:
    """(customer_id, gap_days, weight): every consecutive-order interval of every customer,
    with runs of same-day intervals (all 0 days) carried as one row with their count."""
    days = (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", calendar_date("order_date").alias("day"))
            .agg(row_count().alias("n"), F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    previous_last = F.lag("last").over(Window.partitionBy("customer_id").orderBy("day"))
    between_days = (days.withColumn("previous_last", previous_last)
                    .filter(F.col("previous_last").isNotNull())
                    .select("customer_id", whole_days_between("previous_last", "first").alias("gap_days"),
                            F.lit(1).cast("bigint").alias("weight")))
    same_day = (days.filter(F.col("n") > 1)
                .select("customer_id", F.lit(0).cast("bigint").alias("gap_days"),
                        (F.col("n") - 1).cast("bigint").alias("weight")))
    return between_days.unionByName(same_day)


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Per customer with at least two orders: the number of consecutive-order intervals,
    and their median and longest gap in whole days, for churn warnings.

    The median is exact (linear interpolation between the middle values), from
    weighted gap values, so a customer's runs of same-day orders never expand.
    """
    return (_gap_weights(orders)
            .groupBy("customer_id")
            .agg(F.sum("weight").cast("bigint").alias("intervals"),
                 F.percentile(F.col("gap_days"), 0.5, F.col("weight")).alias("median_gap_days"),
                 F.max("gap_days").alias("longest_gap_days")))


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """How often consecutive orders of one customer lie a given number of whole days
    apart: one row per gap in whole 24-hour periods, with the number of intervals.

    Orders are reduced to (customer, day) rows first.  Consecutive orders on
    the same day are always 0 whole days apart, so a day with n orders adds
    n - 1 such intervals; between days, the gap runs from one active day's
    last order to the next active day's first.  The only window runs over a
    customer's active days, never over their orders, so a busy account
    stays small.  Orders without a customer are left out.
    """
    return (_gap_weights(orders)
            .groupBy("gap_days").agg(F.sum("weight").cast("bigint").alias("intervals")))


def email_key(email: str = "email"):
    """Email with surrounding (Unicode) white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """Email keys held by two or more accounts, with the account ids ascending."""
    return (customers.select(email_key().alias("email_key"), "customer_id")
            .filter(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
            .groupBy("email_key")
            .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
                 row_count().alias("accounts"))
            .filter(F.col("accounts") > 1))

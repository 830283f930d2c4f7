"""Monitoring the order topic: outcomes, duplicates, late and future-dated messages,
and the gap between what the rollup counts and what the fact table gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import row_count
from orderlake.functions.time import (calendar_date, instant_micros, utc_date,
                                      wall_clock_micros)
from orderlake.operators.decode import ARRIVAL_ORDER, accepted_messages, classify_messages
from orderlake.operators.dedup import first_arrivals
from orderlake.schemas import ORDER_FIELDS


def reject_summary(messages: DataFrame) -> DataFrame:
    """Messages per (UTC receive date, outcome); outcome is the reject reason or 'accepted'."""
    return (classify_messages(messages)
            .groupBy(utc_date("broker_ts").alias("received_date"),
                     F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
            .agg(row_count().alias("messages")))


def duplicate_order_ids(messages: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Order ids carried by several accepted messages, or by one and already stored.

    ``versions`` counts distinct decoded ten-field tuples (NULL equal to
    NULL).  Messages are first grouped by (id, tuple), which folds exact
    replays map-side, then by id.
    """
    per_version = (accepted_messages(messages)
                   .groupBy("order_id", F.struct(*ORDER_FIELDS).alias("fields"))
                   .agg(row_count().alias("n"),
                        F.min(F.struct(*ARRIVAL_ORDER, "seq")).alias("first")))
    per_id = (per_version.groupBy("order_id")
              .agg(F.sum("n").cast("bigint").alias("messages"),
                   row_count().alias("versions"),
                   F.min("first").alias("first")))
    stored = stored_orders.select("order_id", F.lit(True).alias("in_store_orders"))
    return (per_id.join(stored, "order_id", "left")
            .select("order_id", "messages", "versions",
                    F.coalesce("in_store_orders", F.lit(False)).alias("in_store_orders"),
                    F.col("first.seq").alias("first_seq"))
            .filter((F.col("messages") > 1) | F.col("in_store_orders")))


def late_order_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages received (UTC date) on a later day than their order date."""
    days_late = F.datediff(utc_date("broker_ts"), calendar_date("order_date"))
    return (accepted_messages(messages)
            .select("seq", "order_id", "order_date", "broker_ts", days_late.alias("days_late"))
            .filter(F.col("days_late") >= 1))


def future_dated_orders(messages: DataFrame) -> DataFrame:
    """Accepted messages whose order time is later than the broker's receive time (as UTC wall clock)."""
    ahead_micros = wall_clock_micros("order_date") - instant_micros("broker_ts")
    return (accepted_messages(messages)
            .select("seq", "order_id", "order_date", "broker_ts",
                    F.floor(ahead_micros / F.lit(1_000_000)).cast("bigint").alias("ahead_seconds"),
                    ahead_micros.alias("ahead_micros"))
            .filter(F.col("ahead_micros") > 0)
            .drop("ahead_micros"))


def inserted_orders(messages: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """The rows a full ingest of ``messages`` appends to the fact table."""
    firsts = first_arrivals(accepted_messages(messages))
    return firsts.join(stored_orders.select("order_id"), "order_id", "left_anti").select(*ORDER_FIELDS)


def rollup_fact_reconciliation(messages: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Per order date: accepted messages (the rollup's count) against orders the fact table gains.

    One linear plan, so the topic is decoded once: accepted messages are
    reduced to (id, date) groups with a count and the earliest arrival
    (map-side first, so a burst of copies of one id never moves whole),
    flagged with whether the id is already stored, and each id's earliest
    group is marked by a window over the id.
    """
    stored = stored_orders.select("order_id", F.lit(True).alias("stored"))
    per_id_day = (accepted_messages(messages)
                  .groupBy("order_id", calendar_date("order_date").alias("order_date"))
                  .agg(row_count().alias("n"), F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"))
                  .join(stored, "order_id", "left"))
    is_first = F.col("arrival") == F.min("arrival").over(Window.partitionBy("order_id"))
    inserted = F.when(is_first & F.col("stored").isNull(), 1).otherwise(0)
    return (per_id_day.withColumn("inserted", inserted)
            .groupBy("order_date")
            .agg(F.sum("n").cast("bigint").alias("accepted_messages"),
                 F.sum("inserted").cast("bigint").alias("inserted_orders"))
            .withColumn("extra_messages", F.col("accepted_messages") - F.col("inserted_orders")))


def rollup_restatement_diff(rollup: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """The stored daily rollup beside the rollup restated from the fact table, for every
    date either of them holds.

    A stored count above the restated one means the rollup counted messages
    the fact table dropped (replays, reused ids); a NULL stored total marks
    a date poisoned by a NULL total; a date missing on one side shows as
    NULL there.  Both join sides are one row per date.
    """
    restated = (stored_orders.select("order_date", "total")
                .groupBy(calendar_date("order_date").alias("sales_date"))
                .agg(F.when(F.count("total") == row_count(), F.sum("total")).cast("decimal(20,2)")
                     .alias("restated_total"),
                     row_count().alias("restated_count")))
    stored = rollup.select("sales_date", F.col("total_sales").alias("stored_total"),
                           F.col("order_count").alias("stored_count"))
    return (stored.join(restated, "sales_date", "full")
            .select("sales_date", "stored_total", "stored_count", "restated_total", "restated_count",
                    (F.coalesce("stored_count", F.lit(0)) - F.coalesce("restated_count", F.lit(0)))
                    .cast("bigint").alias("count_gap"),
                    F.col("stored_total").eqNullSafe(F.col("restated_total")).alias("totals_agree")))

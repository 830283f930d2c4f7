"""Dashboard metrics and the one-record snapshot.

The snapshot is assembled by one final aggregate over a handful of tagged
rows (the headline sums, the top products and the trend), so no cross join
is needed and the pieces stay lazily planned until the snapshot is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.aggregates import money_sum, zero_if_null_money
from orderlake.functions.time import as_date
from orderlake.session import checkpoint_root


def total_sales(orders: DataFrame) -> DataFrame:
    """All-time revenue of stored orders; 0 when there is none."""
    return orders.agg(zero_if_null_money(F.sum("total")).alias("total_sales"))


def today_sales(rollup: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Revenue and order count of ``as_of`` from the rollup; always one row, zeros if absent."""
    return (rollup.filter(F.col("sales_date") == as_date(as_of))
            .agg(zero_if_null_money(F.sum("total_sales")).alias("today_sales"),
                 F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("today_orders")))


def product_name_sales(orders: DataFrame) -> DataFrame:
    """Units and revenue per stored product name (names that differ in any way are distinct)."""
    return (orders.groupBy("product_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 money_sum("total").alias("total_revenue")))


def rank_top_products(per_name: DataFrame, n: int = 5) -> DataFrame:
    return (per_name
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_name").asc_nulls_first())
            .limit(n))


def top_products(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue (NULL first, ties by name)."""
    return rank_top_products(product_name_sales(orders), n)


def sales_trend(rollup: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Rollup rows dated ``as_of - days`` or later (no upper bound), oldest first."""
    return (rollup.filter(F.col("sales_date") >= F.date_sub(as_date(as_of), days))
            .select("sales_date", "total_sales", "order_count")
            .orderBy("sales_date"))


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("today_sales", T.DoubleType()),
    T.StructField("today_orders", T.LongType()),
    T.StructField("top_products", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("quantity", T.LongType()),
        T.StructField("revenue", T.DoubleType())]))),
    T.StructField("sales_trend", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()), T.StructField("sales", T.DoubleType()),
        T.StructField("orders", T.LongType())]))),
])

SNAPSHOT_COLUMNS = ["total_sales", "today_sales", "today_orders", "top_products", "sales_trend"]


def assemble_snapshot(total: DataFrame, today: DataFrame, top: DataFrame, trend: DataFrame) -> DataFrame:
    """One row from the four dashboard pieces, lists ordered as their inputs rank them."""
    top_row = F.struct(F.col("product_name").alias("name"),
                       F.col("total_quantity").alias("quantity"),
                       F.col("total_revenue").cast("double").alias("revenue"))
    trend_row = F.struct(F.date_format("sales_date", "yyyy-MM-dd").alias("date"),
                         F.col("total_sales").cast("double").alias("sales"),
                         F.col("order_count").alias("orders"))
    top_ranked = top.select(
        F.lit("top").alias("part"),
        # NULL revenue ranks first, then revenue descending, then name with NULL first.
        F.struct(F.col("total_revenue").isNotNull().cast("int").alias("k0"),
                 (-F.col("total_revenue")).alias("k1"),
                 F.col("product_name").isNotNull().cast("int").alias("k2"),
                 F.col("product_name").alias("k3")).alias("rank_key"),
        top_row.alias("top_row"))
    trend_ranked = trend.select(F.lit("trend").alias("part"),
                                F.col("sales_date").alias("trend_key"), trend_row.alias("trend_row"))
    pieces = (total.select(F.lit("total").alias("part"), "total_sales")
              .unionByName(today.select(F.lit("today").alias("part"), "today_sales", "today_orders"),
                           allowMissingColumns=True)
              .unionByName(top_ranked, allowMissingColumns=True)
              .unionByName(trend_ranked, allowMissingColumns=True))
    top_list = F.collect_list(F.when(F.col("part") == "top", F.struct("rank_key", "top_row")))
    trend_list = F.collect_list(F.when(F.col("part") == "trend", F.struct("trend_key", "trend_row")))
    return pieces.agg(
        F.max("total_sales").cast("double").alias("total_sales"),
        F.max("today_sales").cast("double").alias("today_sales"),
        F.max("today_orders").cast("bigint").alias("today_orders"),
        F.transform(F.array_sort(top_list), lambda r: r["top_row"]).alias("top_products"),
        F.transform(F.array_sort(trend_list), lambda r: r["trend_row"]).alias("sales_trend"))


def dashboard_snapshot(orders: DataFrame, rollup: DataFrame, as_of: str | dt.date,
                       top_n: int = 5, trend_days: int = 7) -> DataFrame:
    """Total revenue, today's revenue and orders, top products and the trend as one row.

    The total is the sum of the per-name revenues the ranking already
    needs.  The per-name table (one row per product name) is checkpointed
    to the shared checkpoint folder, so the orders are scanned once for both.
    """
    checkpoint_root(orders.sparkSession)
    per_name = product_name_sales(orders).checkpoint()
    total = per_name.agg(zero_if_null_money(F.sum("total_revenue")).alias("total_sales"))
    return assemble_snapshot(total, today_sales(rollup, as_of),
                             rank_top_products(per_name, top_n), sales_trend(rollup, as_of, trend_days))


def snapshot_json(snapshot: DataFrame) -> DataFrame:
    """The snapshot serialised as one JSON document per row (NULLs kept as null)."""
    return snapshot.select(
        F.to_json(F.struct(*SNAPSHOT_COLUMNS), {"ignoreNullFields": "false"}).alias("snapshot"))


def parse_snapshot(json_text: DataFrame, column: str = "value") -> DataFrame:
    """Snapshot rows back from their JSON documents."""
    return json_text.select(F.from_json(column, SNAPSHOT_SCHEMA).alias("s")).select("s.*")

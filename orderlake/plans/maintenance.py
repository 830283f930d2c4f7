"""Table maintenance and scheduled runs: compaction, rollup rebuild, catalog load, nightly reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.time import calendar_date
from orderlake.operators.catalog import catalog_feed_rejects, seed_products
from orderlake.operators.rollup import rebuild_daily_rollup
from orderlake.plans import reports
from orderlake.sources.tables import read_versioned, replace_versioned

ORDER_DAY = "order_day"


def compact_order_table(orders: DataFrame, path: str, rows_per_file: int = 2_000_000) -> int:
    """Rewrite ``orders`` as the next version of the table at ``path``, partitioned by
    calendar date of order_date into files of about ``rows_per_file`` rows.

    Rows are range-partitioned by (day, order id) so output tasks are even
    and each writes a few whole days, whatever the daily volume.  The new
    version becomes current only once all its files are written.
    """
    rows = orders.count()
    cores = orders.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(rows / rows_per_file))
    laid_out = (orders.withColumn(ORDER_DAY, calendar_date("order_date"))
                .repartitionByRange(tasks, ORDER_DAY, "order_id"))
    return replace_versioned(laid_out, path, partition_by=[ORDER_DAY], max_records_per_file=rows_per_file)


def read_order_table(spark, path: str) -> DataFrame:
    """The current version of a compacted order table, without its partition column."""
    return read_versioned(spark, path).drop(ORDER_DAY)


def replace_rollup(orders: DataFrame, path: str) -> int:
    """Restate the daily rollup from stored orders and make it the current rollup table."""
    return replace_versioned(rebuild_daily_rollup(orders).repartition(1), path)


def load_catalog(products: DataFrame, feed: DataFrame, path: str, rejects_path: str) -> int:
    """Load the feed into the catalog table at ``path``; refused rows go to ``rejects_path``."""
    catalog_feed_rejects(feed).write.mode("errorifexists").parquet(rejects_path)
    return replace_versioned(seed_products(products, feed), path)


def nightly_report_plans(orders: DataFrame, basket_lines: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_sales_performance": reports.daily_sales_performance(orders),
        "product_performance": reports.product_performance(orders),
        "top_customers": reports.top_customers(orders),
        "hourly_sales": reports.hourly_sales(orders),
        "payment_method_sales": reports.payment_method_sales(orders),
        "customer_cohorts": reports.customer_cohorts(orders),
        "repeat_customer_rate": reports.repeat_customer_rate(orders),
        "monthly_sales_growth": reports.monthly_sales_growth(orders),
        "customer_lifetime_value": reports.customer_lifetime_value(orders),
        "product_pairs": reports.product_pairs(basket_lines, products),
    }


def run_nightly_reports(orders: DataFrame, basket_lines: DataFrame, products: DataFrame,
                        output_root: str) -> DataFrame:
    """Write each of the ten reports to ``<output_root>/<report>`` and return
    (report, path, rows) read back from what was written.

    The fact table is scanned once per report; each report's plan prunes it
    to the columns it needs.
    """
    spark = orders.sparkSession
    summaries = []
    for name, plan in nightly_report_plans(orders, basket_lines, products).items():
        path = f"{output_root.rstrip('/')}/{name}"
        plan.write.mode("errorifexists").parquet(path)
        summaries.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result

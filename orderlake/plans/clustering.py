"""Order table laid out so that one product's or one customer's orders lie in few files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.schemas import ORDERS
from orderlake.sources.tables import read_versioned, replace_versioned

FILE_NO = "file_no"


def _spread_id(column: str) -> Column:
    """The id plus a fraction by order, so that a best-seller or the guest account can be cut like any range of ids."""
    return F.coalesce(F.col(column), F.lit(0)) + F.pmod(F.xxhash64("order_id", F.lit(column)), F.lit(1 << 20)) / (1 << 20)


def _cuts(value: Column, parts: int) -> Column:
    return F.percentile_approx(value, [k / parts for k in range(1, parts)], 10_000)


def cluster_order_table(orders: DataFrame, path: str, files: int = 64) -> int:
    """Rewrite ``orders`` as the next version of the table at ``path``, in at most ``files`` files of about equal size.

    The products are cut into ranges with equally many orders, and each range into such ranges of customers.
    So a product lies in one file per customer range, and a customer in one per product range: about the
    square root of ``files`` either way.  The smallest and largest id that Parquet keeps for every file let readers
    skip the others.  Only the cuts, fewer than ``files`` numbers, pass through the driver.
    """
    side = max(1, math.isqrt(files))
    product, customer = _spread_id("product_id"), _spread_id("customer_id")
    if side == 1:
        return replace_versioned(orders.withColumn(FILE_NO, F.lit(1)).coalesce(1), path, partition_by=[FILE_NO])
    cuts = orders.agg(_cuts(product, side)).first()[0] or []
    strip = sum((product > cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    within = dict(orders.groupBy(strip.alias("strip")).agg(_cuts(customer, side)).collect())
    # A strip without rows has no cuts; none of its numbers is ever looked up.
    part = sum((customer > F.array(*[F.lit(within[s][k] if s in within else 0.0) for s in range(side)])[strip]).cast("int")
               for k in range(side - 1))
    placed = orders.withColumn(FILE_NO, (strip * side + part + 1).cast("int"))
    return replace_versioned(placed.repartition(files, FILE_NO).sortWithinPartitions(FILE_NO, "product_id", "customer_id"),
                             path, partition_by=[FILE_NO])


def read_clustered_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a clustered order table, with the number of the file that holds each row."""
    return read_versioned(spark, path, schema=StructType([*ORDERS.fields, StructField(FILE_NO, IntegerType())]))

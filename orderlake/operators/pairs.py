"""Products bought together in one basket.

Lines are first collapsed to one row per (order, product) with the number
of lines it has, and lines for products outside the catalog are dropped by
a broadcast semi-join.  The self-join on ``order_id`` then pairs distinct
products only, so a basket contributes at most C(k, 2) pairs for its k
distinct catalog products, however many lines or exported copies it has.
A basket's line multiplicities are carried as weights: two products on
``a`` and ``b`` lines form ``a × b`` line pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import row_count
from orderlake.operators.joins import maybe_broadcast


def basket_products(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order_id, product_id) of catalog products with its line count ``lines``."""
    catalog_ids = maybe_broadcast(products.select("product_id"))
    return (basket_lines
            .select("order_id", "product_id")
            .filter(F.col("product_id").isNotNull())
            .join(catalog_ids, "product_id", "left_semi")
            .groupBy("order_id", "product_id")
            .agg(row_count().alias("lines")))


def _id_pairs(per_basket: DataFrame) -> DataFrame:
    a, b = per_basket.alias("a"), per_basket.alias("b")
    return (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                   & (F.col("a.product_id") < F.col("b.product_id")))
            .select(F.col("a.order_id").alias("order_id"),
                    F.col("a.product_id").alias("product1_id"),
                    F.col("b.product_id").alias("product2_id"),
                    (F.col("a.lines") * F.col("b.lines")).alias("line_pairs")))


def product_pair_counts(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """For every pair of catalog product ids (lower first) seen together, the number
    of distinct baskets holding both."""
    return (_id_pairs(basket_products(basket_lines, products))
            .groupBy("product1_id", "product2_id")
            .agg(row_count().alias("orders_together")))


def named_pair_counts(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line-pair counts per (lower id's catalog name, higher id's catalog name).

    Every pair of lines with different product ids in one basket counts, so
    repeated lines multiply; different id pairs with the same two names merge.
    """
    id_pairs = (_id_pairs(basket_products(basket_lines, products))
                .groupBy("product1_id", "product2_id")
                .agg(F.sum("line_pairs").alias("line_pairs")))
    names = maybe_broadcast(products.select("product_id", "product_name"))
    n1 = names.select(F.col("product_id").alias("product1_id"), F.col("product_name").alias("product1_name"))
    n2 = names.select(F.col("product_id").alias("product2_id"), F.col("product_name").alias("product2_name"))
    return (id_pairs.join(n1, "product1_id").join(n2, "product2_id")
            .groupBy("product1_name", "product2_name")
            .agg(F.sum("line_pairs").cast("bigint").alias("times_ordered_together")))


def basket_attach_rate(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """For each ordered pair of catalog products (anchor, other) seen together: the
    baskets holding the anchor, those also holding the other, and the share.

    Built from the unordered pair counts and per-product basket counts, so
    the pair work is done once for both directions.
    """
    per_basket = basket_products(basket_lines, products)
    baskets = per_basket.groupBy("product_id").agg(row_count().alias("anchor_baskets"))
    pairs = (_id_pairs(per_basket).groupBy("product1_id", "product2_id")
             .agg(row_count().alias("together")))
    both_ways = (pairs.select(F.col("product1_id").alias("anchor_id"), F.col("product2_id").alias("other_id"),
                              "together")
                 .unionByName(pairs.select(F.col("product2_id").alias("anchor_id"),
                                           F.col("product1_id").alias("other_id"), "together")))
    return (both_ways.join(baskets.withColumnRenamed("product_id", "anchor_id"), "anchor_id")
            .select("anchor_id", "other_id", "anchor_baskets", F.col("together").alias("baskets_with_other"),
                    (F.col("together") / F.col("anchor_baskets")).alias("attach_rate")))

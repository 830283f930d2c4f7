"""Products to offer a customer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import row_count
from orderlake.operators.joins import maybe_broadcast
from orderlake.operators.pairs import product_pair_counts


def _partners(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """(last_id, partners): the catalog products seen in one basket with each, the most frequent first."""
    pairs = product_pair_counts(basket_lines, products)
    sides = F.explode(F.array(F.struct(F.col("product1_id").alias("last_id"), F.col("product2_id").alias("other")),
                              F.struct(F.col("product2_id").alias("last_id"), F.col("product1_id").alias("other"))))
    return (pairs.select(sides.alias("side"), "orders_together")
            .groupBy("side.last_id")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("orders_together")).alias("order"),
                                                      F.col("side.other").alias("product_id")))).alias("partners")))


def recommend_products(orders: DataFrame, basket_lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` catalog products per customer: those most often in one basket with the product bought last.

    Products the customer has already, from orders or their baskets, are left out.  A customer who has k
    products meets only the first n + k partners of the last one, which always hold the n to offer; the
    lists grow with the catalog, not with the orders.
    """
    catalog = maybe_broadcast(products.select("product_id", "product_name"))
    known = orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "product_id", "order_date")
    last = (known.join(catalog, "product_id", "left_semi").groupBy("customer_id")
            .agg(F.max(F.struct("order_date", "order_id", "product_id"))["product_id"].alias("last_id")))
    in_baskets = (basket_lines.select("order_id", "product_id").distinct()
                  .join(known.select("order_id", "customer_id"), "order_id").select("customer_id", "product_id"))
    owned = (known.select("customer_id", "product_id").unionByName(in_baskets)
             .filter(F.col("product_id").isNotNull()).distinct())
    reach = owned.groupBy("customer_id").agg((row_count() + n).cast("int").alias("reach"))
    candidates = (last.join(reach, "customer_id").join(_partners(basket_lines, products), "last_id")
                  .select("customer_id", "last_id", F.explode(F.slice("partners", F.lit(1), F.col("reach"))).alias("p"))
                  .select("customer_id", "last_id", "p.product_id", (-F.col("p.order")).alias("orders_together")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("orders_together"), "product_id")
    return (candidates.join(owned, ["customer_id", "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .join(catalog, "product_id")
            .select("customer_id", "rank", "product_id", "product_name", F.col("last_id").alias("because_product_id"),
                    "orders_together"))

"""Sets of products that are bought together more often than chance would have it.

Frequent sets come from Spark's FP-growth, which searches the baskets of each product's
conditional tree on its own and extends only sets that are frequent themselves.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import maybe_broadcast
from orderlake.operators.pairs import basket_products


def product_bundles(basket_lines: DataFrame, products: DataFrame, min_share: float = 0.001,
                    min_baskets: int = 5) -> DataFrame:
    """Every set of two or more catalog products that at least ``min_baskets`` baskets and ``min_share`` of them hold.

    ``lift`` tells how many times more often the products meet than if they were bought
    independently.  However many lines name a product, its basket holds it once.
    """
    baskets = (basket_products(basket_lines, products).groupBy("order_id")
               .agg(F.collect_list("product_id").alias("items")).select("items"))
    n = baskets.count()
    least = max(min_baskets, math.ceil(round(min_share * n, 6)), 1)
    # Half a basket less keeps the share's rounding from moving the limit.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1)))
    sets = model.fit(baskets).freqItemsets.select(
        F.sort_array("items").cast("array<bigint>").alias("product_ids"), F.col("freq").alias("baskets"))
    if n < least:
        sets = sets.limit(0)
    single = sets.filter(F.size("product_ids") == 1).select(
        F.col("product_ids")[0].alias("product_id"), (F.col("baskets") / n).alias("share"))
    chance = F.aggregate(F.sort_array(F.collect_list("share")), F.lit(1.0), lambda a, b: a * b)
    support = F.col("baskets") / n
    return (sets.filter(F.size("product_ids") > 1).withColumn("product_id", F.explode("product_ids"))
            .join(maybe_broadcast(single), "product_id").groupBy("product_ids", "baskets").agg(chance.alias("chance"))
            .select("product_ids", "baskets", support.alias("support"), (support / F.col("chance")).alias("lift")))

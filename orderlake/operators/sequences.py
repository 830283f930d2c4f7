"""What customers buy one after another, over any number of orders.

Patterns grow by one category at a time.  For each customer and frequent pattern only one fact is
kept: the earliest order at which the pattern is complete.  Whatever can follow it at all can
follow from there, so the next category is looked for among later orders only.  A pattern can be
frequent only if it is without its last category, so each step starts from the frequent ones.

Many patterns of a customer are complete at the same order.  What comes next is looked for once for each such
order, not for each pattern.  Histories are never gathered in one place; a customer with a large share of all
orders is joined and reduced like any other rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.time import sortable, wall_clock_micros
from orderlake.operators.joins import join_dimension, maybe_broadcast
from orderlake.session import checkpoint_root


def extend_patterns(followed: DataFrame, bought: DataFrame) -> DataFrame:
    """Every pattern that a customer follows with each category bought later, and the earliest order that completes it."""
    later = (bought.join(followed.select("customer_id", "done").distinct(), "customer_id").filter(F.col("at") > F.col("done"))
             .groupBy("customer_id", "done", "category").agg(F.min("at").alias("next")))
    return followed.join(later, ["customer_id", "done"]).select(
        "customer_id", F.array_append("pattern", F.col("category")).alias("pattern"), F.col("next").alias("done"))


def next_purchase_patterns(orders: DataFrame, products: DataFrame, min_share: float = 0.1,
                           min_customers: int = 5) -> DataFrame:
    """Every sequence of two or more categories that enough customers follow, with how likely its last step is.

    A customer follows a pattern if its categories appear in the order of their purchases, each in
    a later order than the one before.  Enough are ``min_customers`` and ``min_share`` of all customers with
    an order in a known category.
    """
    checkpoint_root(orders.sparkSession)
    known = products.filter("category is not null").select("product_id", "category")
    dated = orders.filter("customer_id is not null").select(
        "customer_id", "product_id", sortable(wall_clock_micros("order_date"), F.col("order_id")).alias("at"))
    bought = join_dimension(dated, known, "product_id").select("customer_id", "category", "at").checkpoint()
    customers = bought.select("customer_id").distinct().count()
    least = max(min_customers, math.ceil(round(min_share * customers, 6)))

    followed = bought.groupBy("customer_id", F.array("category").alias("pattern")).agg(F.min("at").alias("done"))
    found = []
    while True:
        followed = followed.checkpoint()
        frequent = followed.groupBy("pattern").agg(F.count("*").alias("customers")).filter(F.col("customers") >= least).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            break
        going = followed.join(maybe_broadcast(frequent.select("pattern")), "pattern", "left_semi")
        followed = extend_patterns(going, bought)
    patterns = reduce(DataFrame.unionByName, found)
    before = patterns.select(F.col("pattern").alias("beginning"), F.col("customers").alias("began"))
    return (patterns.filter(F.size("pattern") > 1).withColumn("beginning", F.slice("pattern", 1, F.size("pattern") - 1))
            .join(maybe_broadcast(before), "beginning")
            .select("pattern", "customers", (F.col("customers") / F.col("began")).alias("likelihood")))

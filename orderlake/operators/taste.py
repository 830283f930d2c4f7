"""Product offers by taste, learned from who bought what."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import maybe_broadcast

OFFERS = "customer_id bigint, rank int, product_id bigint, score double"
#: Customers scored at a time, which bounds a task's memory to this many rows of the catalog's length.
SCORED_TOGETHER = 500


def _number_customers(bought: DataFrame) -> DataFrame:
    """(customer_id, user) with users numbered from 0, as the factorisation needs 32-bit ids and accounts may exceed them."""
    ids = bought.select("customer_id").distinct().withColumn("part", F.spark_partition_id()).checkpoint()
    before, offsets = 0, []
    for part, held in sorted(ids.groupBy("part").count().collect()):
        offsets.append((part, before))
        before += held
    within = F.row_number().over(Window.partitionBy("part").orderBy("customer_id")) - 1
    start = F.broadcast(ids.sparkSession.createDataFrame(offsets, "part int, start bigint"))
    return ids.withColumn("within", within).join(start, "part").select(
        "customer_id", (F.col("start") + F.col("within")).cast("int").alias("user"))


def recommend_by_taste(orders: DataFrame, products: DataFrame, cutoff: dt.date, n: int = 5, factors: int = 8,
                       popularity: float = 2.0) -> DataFrame:
    """The ``n`` catalog products each customer most probably buys next among those they have not bought before ``cutoff``.

    Purchases are factorised by alternating least squares over implicit preferences.  A product's score is its fit to
    the customer plus ``popularity`` times the share of customers who bought it; the second part decides for customers
    who bought too little to show a taste.  Products never sold can still be offered, after all others.

    What grows with the customers stays distributed.  Only the catalog's factors, ``factors`` numbers a product, pass
    through the driver.  A customer's purchases are distinct products, so even the busiest account has a short list.
    """
    spark = orders.sparkSession
    catalog = sorted(r[0] for r in products.select("product_id").filter("product_id IS NOT NULL").distinct().collect())
    items = spark.createDataFrame(list(zip(catalog, range(len(catalog)))), "product_id bigint, item int")
    bought = (orders.filter((F.col("order_date") < F.lit(cutoff)) & F.col("customer_id").isNotNull())
              .join(maybe_broadcast(items), "product_id").select("customer_id", "item").distinct().checkpoint())
    if bought.isEmpty():
        return spark.createDataFrame([], OFFERS)
    users = _number_customers(bought).checkpoint()
    ratings = bought.join(users, "customer_id").select("user", "item", F.lit(1.0).alias("rating"))
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=factors, alpha=0.2,
                regParam=0.1, maxIter=8, seed=1).fit(ratings)
    tastes, shares = np.zeros((len(catalog), factors)), np.zeros(len(catalog))
    for item, features in model.itemFactors.collect():
        tastes[item] = features
    for item, buyers in bought.groupBy("item").count().collect():
        shares[item] = buyers
    shares *= popularity / users.count()
    product_ids = np.array(catalog)

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SCORED_TOGETHER):
                rows = batch.iloc[at:at + SCORED_TOGETHER]
                scores = np.stack(rows["features"].to_list()) @ tastes.T + shares
                for row, items in enumerate(rows["items"]):
                    scores[row, items] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                found = np.take_along_axis(scores, best, axis=1)
                row, rank = np.nonzero(found > -np.inf)
                yield pd.DataFrame({"customer_id": rows["customer_id"].to_numpy()[row], "rank": rank + 1,
                                    "product_id": product_ids[best[row, rank]], "score": found[row, rank]})

    own = bought.groupBy("customer_id").agg(F.collect_list("item").alias("items"))
    return (own.join(users, "customer_id").join(model.userFactors.withColumnRenamed("id", "user"), "user")
            .select("customer_id", "items", "features").mapInPandas(offer, OFFERS))

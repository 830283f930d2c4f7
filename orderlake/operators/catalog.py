"""Catalog loading: refuse incomplete feed rows, insert new products, price basket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import join_dimension, maybe_broadcast

NAME_LIMIT = 100


def feed_reject_reason() -> F.Column:
    """First failing check of a catalog feed row, or NULL if it is loadable."""
    return (F.when(F.col("product_id").isNull(), F.lit("null_id"))
            .when(F.col("product_name").isNull(), F.lit("null_name"))
            .when(F.col("price").isNull(), F.lit("null_price"))
            .when(F.char_length("product_name") > NAME_LIMIT, F.lit("too_long")))


def catalog_feed_rejects(feed: DataFrame) -> DataFrame:
    return (feed.select("feed_seq", "product_id", feed_reject_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def seed_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """The catalog after loading ``feed``: existing products untouched, and for each
    new product id its first loadable feed row by ``feed_seq``; values kept as received."""
    loadable = feed.filter(feed_reject_reason().isNull())
    first = (loadable.groupBy("product_id")
             .agg(F.min(F.struct("feed_seq", "product_name", "price", "category")).alias("row"))
             .select("product_id", "row.product_name", "row.price", "row.category"))
    new = first.join(maybe_broadcast(products.select("product_id")), "product_id", "left_anti")
    return products.select("product_id", "product_name", "price", "category").unionByName(new)


def price_order_lines(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Basket lines priced from the catalog: name, list price and price × quantity.

    Lines whose product is not in the catalog drop out; the catalog is
    broadcast after a size check, so a best-selling product does not skew
    a shuffle.
    """
    catalog = products.select("product_id", "product_name", "price")
    return (join_dimension(basket_lines.select("order_id", "line_no", "product_id", "quantity"), catalog,
                           "product_id")
            .select("order_id", "line_no", "product_id", "product_name", "quantity", "price",
                    (F.col("price") * F.col("quantity")).alias("total")))

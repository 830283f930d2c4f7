"""Data-quality and catalog-aware plans over stored orders, baskets and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, row_count
from orderlake.operators.joins import join_dimension, maybe_broadcast
from orderlake.schemas import MONEY_SUM


def order_total_mismatches(orders: DataFrame) -> DataFrame:
    """Orders whose charged total is not exactly price × quantity (all three present)."""
    expected = F.col("price") * F.col("quantity")
    return (orders
            .filter(F.col("price").isNotNull() & F.col("quantity").isNotNull()
                    & F.col("total").isNotNull() & (F.col("total") != expected))
            .select("order_id", "price", "quantity", "total",
                    expected.alias("expected_total"),
                    (F.col("total") - expected).alias("difference")))


def catalog_price_drift(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product: orders, orders charged off the list price, and the price range charged."""
    catalog = maybe_broadcast(products.select("product_id", F.col("price").alias("list_price")))
    return (orders.filter(F.col("price").isNotNull())
            .select("product_id", "price")
            .join(catalog, "product_id")
            .groupBy("product_id", "list_price")
            .agg(row_count().alias("orders"),
                 F.sum(F.when(F.col("price") != F.col("list_price"), 1).otherwise(0)).cast("bigint")
                 .alias("off_list_orders"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def product_name_conflicts(products: DataFrame) -> DataFrame:
    """Catalog names held by more than one product id, compared exactly."""
    return (products.groupBy("product_name")
            .agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"),
                 row_count().alias("id_count"))
            .filter(F.col("id_count") > 1))


def orphan_order_references(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose customer or product id is missing from its dimension table.

    The distinct customer ids of the orders are checked first, so that neither the
    guest account's orders nor those without a customer meet in one task; only the
    orders of the few unknown ids are then picked out, where they lie if the ids are
    few enough to broadcast.
    """
    unknown_customers = maybe_broadcast(
        orders.select("customer_id").filter("customer_id is not null").distinct()
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .withColumn("_customer_unknown", F.lit(True)))
    known_products = maybe_broadcast(products.select("product_id", F.lit(True).alias("_product_known")))
    flagged = (orders.select("order_id", "customer_id", "product_id")
               .join(known_products, "product_id", "left")
               .join(unknown_customers, "customer_id", "left"))
    missing_customer = F.when(F.col("_customer_unknown"),
                              F.struct(F.lit("customer").alias("missing"), F.col("customer_id").alias("ref_id")))
    missing_product = F.when(F.col("product_id").isNotNull() & F.col("_product_known").isNull(),
                             F.struct(F.lit("product").alias("missing"), F.col("product_id").alias("ref_id")))
    return (flagged
            .filter(missing_customer.isNotNull() | missing_product.isNotNull())
            .select("order_id", F.explode(F.array(missing_customer, missing_product)).alias("m"))
            .filter(F.col("m").isNotNull())
            .select("order_id", "m.missing", "m.ref_id"))


def sales_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per catalog category; unknown products fall in NULL."""
    return (join_dimension(orders.select("product_id", "quantity", "total"),
                           products.select("product_id", "category"), "product_id", "left")
            .groupBy("category")
            .agg(row_count().alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 money_sum("total").alias("revenue")))


def top_products_by_category(orders: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` stored product names with the highest revenue within each catalog category.

    Orders take the category of their product id (NULL when unknown).  The
    ranking window runs over per-(category, name) totals, at most one row
    per name, so a hot category never brings its orders into one task.
    """
    catalog = maybe_broadcast(products.select("product_id", "category"))
    per_name = (orders.select("product_id", "product_name", "quantity", "total")
                .join(catalog, "product_id", "left")
                .groupBy("category", "product_name")
                .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                     money_sum("total").alias("total_revenue")))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(
        F.col("total_revenue").desc_nulls_first(), F.col("product_name").asc_nulls_first()))
    return (per_name.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_name",
                    "total_quantity", "total_revenue"))


def order_basket_totals(basket_lines: DataFrame) -> DataFrame:
    """Per basket: lines, distinct products, units and value, counting exported copies once.

    Copies share (order_id, line_no), so one row is kept per line before the
    per-basket aggregate.
    """
    lines = basket_lines.dropDuplicates(["order_id", "line_no"])
    value = F.col("quantity") * F.col("unit_price")
    return (lines.groupBy("order_id")
            .agg(row_count().alias("lines"),
                 F.count_distinct("product_id").alias("distinct_products"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM).alias("basket_value")))

"""The price that was in force when something was bought, judged by what orders were charged.

Single charges are noisy (promotions, price changes), so the price in force is the median of a
product's latest charges before the purchase.  This is an as-of join: charges and purchases of a
product are put in one order of time, and each purchase takes the last median before it.

A best-selling product has a large share of all charges, so each product's time is cut into
months.  A month starts with the latest charges carried over from the months before it, which
makes it independent of them; one month of one product is the largest piece of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.time import month_start

LATEST_CHARGES = 5
_CHARGE = "struct<order_date:timestamp_ntz, order_id:bigint, price:decimal(10,2)>"


def _carried_over(charges: DataFrame, purchases: DataFrame, latest: int) -> DataFrame:
    """For each product and month with a charge or purchase, the latest charges of all earlier months."""
    newest = Window.partitionBy("product_id", "month").orderBy(F.desc("order_date"), F.desc("order_id"))
    ends = (charges.withColumn("place", F.row_number().over(newest)).filter(F.col("place") <= latest)
            .select("product_id", "month", F.struct("order_date", "order_id", "price").alias("charge")))
    months = ends.unionByName(purchases.select("product_id", "month").distinct(), allowMissingColumns=True)
    # At most ``latest`` charges a month are left, so a product's row list follows the calendar, not its sales.
    before = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.slice(F.sort_array(F.flatten(F.collect_list("charges").over(before)), asc=False), 1, latest)
    return (months.groupBy("product_id", "month").agg(F.collect_list("charge").cast(f"array<{_CHARGE}>").alias("charges"))
            .withColumn("kept", kept).select("product_id", "month", F.inline("kept")))


def prices_in_force(orders: DataFrame, purchases: DataFrame, latest: int = LATEST_CHARGES) -> DataFrame:
    """``purchases`` with ``price_in_force``: the median of the product's ``latest`` charges strictly before ``bought_at``.

    ``purchases`` has ``product_id`` and ``bought_at``; without either, or without an earlier charge, the
    price is null.  Charges at the same time follow each other by order id.  Of an even number of
    charges the lower middle one counts.
    """
    charges = (orders.filter("product_id is not null and price is not null")
               .select("product_id", "order_date", "order_id", "price", month_start("order_date").alias("month")))
    known = F.col("product_id").isNotNull() & F.col("bought_at").isNotNull()
    dated = purchases.filter(known).withColumn("month", month_start("bought_at"))

    recent = (Window.partitionBy("product_id", "month").orderBy("order_date", "order_id").rowsBetween(1 - latest, 0))
    prices = F.sort_array(F.collect_list("price").over(recent))
    medians = charges.unionByName(_carried_over(charges, dated, latest)).select(
        "product_id", "month", F.col("order_date").alias("at"), "order_id",
        F.element_at(prices, F.floor((F.size(prices) + 1) / 2).cast("int")).alias("median"))
    # A purchase comes before the charges of its own moment.
    moments = medians.withColumn("is_charge", F.lit(1)).unionByName(
        dated.select("product_id", "month", F.col("bought_at").alias("at"), F.lit(0).alias("is_charge"),
                     F.struct(*purchases.columns).alias("purchase")), allowMissingColumns=True)
    so_far = Window.partitionBy("product_id", "month").orderBy("at", "is_charge", "order_id")
    found = (moments.withColumn("price_in_force", F.last("median", ignorenulls=True).over(so_far))
             .filter("is_charge = 0").select("purchase.*", "price_in_force"))
    return found.unionByName(purchases.filter(~known), allowMissingColumns=True)


def basket_prices_in_force(orders: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Each basket line's unit price beside the price in force when the basket was bought; copies of a line count once."""
    lines = basket_lines.dropDuplicates(["order_id", "line_no"]).select("order_id", "line_no", "product_id", "unit_price")
    bought = lines.join(orders.select("order_id", F.col("order_date").alias("bought_at")), "order_id", "left")
    return prices_in_force(orders, bought).select(
        "order_id", "line_no", "product_id", "bought_at", "unit_price", "price_in_force",
        (F.col("unit_price") - F.col("price_in_force")).alias("difference"))

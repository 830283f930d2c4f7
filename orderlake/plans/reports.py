"""The ten order reports.

Each takes the order fact table (columns as in ``schemas.ORDERS``; only the
columns a report uses are required) and returns a lazily planned DataFrame
with the report's columns and row order.  All grouping is hash aggregation
with a map-side partial step, so a hot key such as the guest account is
combined before the shuffle.  Money stays decimal through every sum; means
and ratios are doubles.  Descending orders put NULL first, and ties are
broken by the group keys so limits are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import (mean_as_double, money_sum, percent,
                                            row_count)
from orderlake.functions.time import (calendar_date, hour_of_day, month_start,
                                      months_between_starts, whole_days_between)
from orderlake.operators.joins import join_dimension
from orderlake.operators.pairs import named_pair_counts


def daily_sales_performance(orders: DataFrame) -> DataFrame:
    """Revenue, order count and mean order value per calendar day, newest first."""
    return (orders
            .groupBy(calendar_date("order_date").alias("day"))
            .agg(money_sum("total").alias("daily_sales"),
                 row_count().alias("order_count"),
                 mean_as_double("total").alias("avg_order_value"))
            .orderBy(F.col("day").desc_nulls_first()))


def product_performance(orders: DataFrame) -> DataFrame:
    """Per (product_id, product_name) as stored: orders, revenue, revenue per unit, units.

    ``units_sold`` counts orders; the units themselves are ``total_quantity``.
    """
    return (orders
            .groupBy("product_id", "product_name")
            .agg(row_count().alias("units_sold"),
                 money_sum("total").alias("total_revenue"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"))
            .withColumn("avg_unit_price",
                        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_quantity")))
            .select("product_id", "product_name", "units_sold", "total_revenue",
                    "avg_unit_price", "total_quantity")
            .orderBy(F.col("total_revenue").desc_nulls_first(),
                     F.col("product_id").asc_nulls_first(), F.col("product_name").asc_nulls_first()))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Per customer (NULL is one group): order count, spend, mean and last order time."""
    return (orders
            .groupBy("customer_id")
            .agg(row_count().alias("order_count"),
                 money_sum("total").alias("total_spent"),
                 mean_as_double("total").alias("avg_order_value"),
                 F.max("order_date").alias("last_order_date")))


def top_customers(orders: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` customers with the highest spend (NULL spend first, then lower id)."""
    return (customer_spend(orders)
            .orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc_nulls_first())
            .limit(n))


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Revenue and order count per hour of day, pooled over all days."""
    return (orders
            .groupBy(hour_of_day("order_date").alias("hour_of_day"))
            .agg(money_sum("total").alias("total_sales"), row_count().alias("order_count"))
            .orderBy("hour_of_day"))


def payment_method_sales(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per payment method exactly as stored."""
    return (orders
            .groupBy("payment_method")
            .agg(row_count().alias("order_count"),
                 money_sum("total").alias("total_sales"),
                 mean_as_double("total").alias("avg_order_value"))
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("payment_method").asc_nulls_first()))


def payment_method_key(c: str = "payment_method"):
    """A payment method with case and surrounding white space folded away."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def payment_method_sales_normalised(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per payment method with spellings that
    differ only in case or surrounding spaces folded together (NULL is one group),
    with the stored spellings that were folded."""
    return (orders
            .groupBy(payment_method_key().alias("payment_method"))
            .agg(row_count().alias("order_count"),
                 money_sum("total").alias("total_sales"),
                 mean_as_double("total").alias("avg_order_value"),
                 F.array_sort(F.collect_set("payment_method")).alias("spellings"))
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("payment_method").asc_nulls_first()))


def payment_method_share_by_month(orders: DataFrame) -> DataFrame:
    """Per calendar month and stored payment method (NULL is one method): orders,
    revenue, and their shares of the month's orders and revenue.

    The month totals come from a window over the month's per-method rows,
    a handful per month, never over orders.
    """
    per_method = (orders.groupBy(month_start("order_date").alias("month"), "payment_method")
                  .agg(row_count().alias("orders"), money_sum("total").alias("revenue")))
    month = Window.partitionBy("month")
    return per_method.select(
        "month", "payment_method", "orders", "revenue",
        (F.col("orders") / F.sum("orders").over(month)).alias("order_share"),
        F.try_divide(F.col("revenue").cast("double"), F.sum("revenue").over(month).cast("double"))
        .alias("revenue_share"))


def customer_months(orders: DataFrame) -> DataFrame:
    """One row per (customer, order month) with the month's revenue and the
    customer's cohort month (month of the first order).  NULL customers drop.

    Orders are reduced to customer-months before the window, so the window's
    shuffle carries at most one row per customer per month, however many
    orders a hot account places.
    """
    per_month = (orders
                 .filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", month_start("order_date").alias("order_month"))
                 .agg(F.sum("total").alias("revenue")))
    return per_month.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))


def customer_cohorts(orders: DataFrame, wrap_months: bool = True) -> DataFrame:
    """Active customers and revenue per (cohort month, order month).

    ``month_number`` is the month component of the gap, wrapping at twelve
    (13 months later gives 1); ``wrap_months=False`` counts elapsed months.
    """
    elapsed = months_between_starts("cohort_month", "order_month")
    month_number = F.pmod(elapsed, F.lit(12)) if wrap_months else elapsed
    return (customer_months(orders)
            .groupBy("cohort_month", "order_month")
            .agg(row_count().alias("customers"), money_sum("revenue").alias("revenue"))
            .select("cohort_month", "order_month", month_number.cast("int").alias("month_number"),
                    "customers", "revenue")
            .orderBy("cohort_month", "order_month"))


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Customers (NULL is one), those with more than one order, and their share."""
    repeat = F.sum(F.when(F.col("order_count") > 1, 1).otherwise(0))
    return (orders
            .groupBy("customer_id").agg(row_count().alias("order_count"))
            .agg(row_count().alias("total_customers"), repeat.cast("bigint").alias("repeat_customers"))
            .withColumn("repeat_rate_percentage", percent(F.col("repeat_customers"), F.col("total_customers"))))


def monthly_sales(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(month_start("order_date").alias("month"))
            .agg(money_sum("total").alias("monthly_sales")))


def monthly_sales_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's and the percentage change.

    Each month's total is emitted twice, as itself and shifted one month
    forward as the next month's "previous"; one small group-by over month
    pairs them.  A month after a gap gets NULL rather than an older month,
    and the orders are scanned and aggregated once.
    """
    months = monthly_sales(orders)
    as_current = F.struct(F.col("month"), F.lit(True).alias("current"), F.col("monthly_sales").alias("sales"))
    as_previous = F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("current"),
                           F.col("monthly_sales").alias("sales"))
    paired = (months.select(F.explode(F.array(as_current, as_previous)).alias("r")).select("r.*")
              .groupBy("month")
              .agg(F.max(F.col("current").cast("int")).alias("has_current"),
                   F.max(F.when(F.col("current"), F.col("sales"))).alias("monthly_sales"),
                   F.max(F.when(~F.col("current"), F.col("sales"))).alias("previous_month_sales"))
              .filter(F.col("has_current") == 1))
    return (paired
            .select("month", "monthly_sales", "previous_month_sales",
                    percent(F.col("monthly_sales") - F.col("previous_month_sales"),
                            F.col("previous_month_sales")).alias("growth_rate_percentage"))
            .orderBy(F.col("month").desc_nulls_first()))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Mean spend and projected annual spend over customers with at least one whole day of tenure."""
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.sum("total").alias("total_spent"),
                         whole_days_between(F.min("order_date"), F.max("order_date")).alias("tenure")))
    kept = per_customer.filter(F.col("tenure") > 0)
    return kept.agg(
        mean_as_double("total_spent").alias("avg_clv"),
        (F.avg(F.col("total_spent").cast("double") / F.col("tenure")) * F.lit(365.0))
        .alias("projected_annual_clv"))


def customer_lifetime_value_by_cohort(orders: DataFrame) -> DataFrame:
    """As ``customer_lifetime_value``, per month of the customers' first order; orders without a customer are left out."""
    per_customer = (orders.filter("customer_id is not null").groupBy("customer_id")
                    .agg(month_start(F.min("order_date")).alias("cohort_month"), F.sum("total").alias("total_spent"),
                         whole_days_between(F.min("order_date"), F.max("order_date")).alias("tenure")))
    return (per_customer.filter(F.col("tenure") > 0).groupBy("cohort_month").agg(
        row_count().alias("customers"), mean_as_double("total_spent").alias("avg_clv"),
        F.avg(F.col("total_spent").cast("double") / F.col("tenure") * F.lit(365.0)).alias("projected_annual_clv")))


def sales_cube(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue and distinct customers for every combination of month, category
    and payment method, with all subtotals and the grand total.

    Orders are first summed per customer and finest combination, so the cube's eight
    grouping sets expand those sums, and a hot customer counts once in each.
    """
    dimensions = ["month", "category", "payment_method"]
    finest = (join_dimension(orders, products.select("product_id", "category"), "product_id", "left")
              .groupBy(month_start("order_date").alias("month"), "category", "payment_method", "customer_id")
              .agg(row_count().alias("orders"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue")))
    totalled = [F.grouping(d).cast("boolean").alias(name)
                for d, name in zip(dimensions, ["all_months", "all_categories", "all_payment_methods"])]
    sums = [F.sum("orders").cast("bigint").alias("orders"), F.sum("units").cast("bigint").alias("units"),
            money_sum("revenue").alias("revenue")]
    cube = finest.cube(*dimensions).agg(*totalled, *sums, F.countDistinct("customer_id").alias("customers"))
    return cube.filter("orders > 0")


def product_pairs(basket_lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalog-name pairs most often bought together (see operators.pairs)."""
    return (named_pair_counts(basket_lines, products)
            .orderBy(F.col("times_ordered_together").desc_nulls_first(),
                     F.col("product1_name").asc_nulls_first(), F.col("product2_name").asc_nulls_first())
            .limit(n))


__all__ = [
    "daily_sales_performance", "product_performance", "top_customers", "hourly_sales",
    "payment_method_sales", "customer_cohorts", "repeat_customer_rate", "monthly_sales_growth",
    "customer_lifetime_value", "customer_lifetime_value_by_cohort", "sales_cube", "product_pairs", "customer_spend", "customer_months",
    "monthly_sales", "payment_method_sales_normalised", "payment_method_key", "payment_method_share_by_month",
]

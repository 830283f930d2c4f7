"""Demand forecasts for planning stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.time import as_date, calendar_date

PERIOD_DAYS = 28
YEAR_DAYS = 364


def product_demand_forecast(orders: DataFrame, products: DataFrame, as_of: str | dt.date,
                            recent_weight: float = 0.25) -> DataFrame:
    """Units each catalog product will sell in the four weeks from ``as_of``, with those of the four weeks before.

    One product's four weeks are few sales and mostly chance.  So the forecast shares out the shop's recent volume by
    what products sold over the past year, and gives the product's own recent units ``recent_weight``.
    """
    end, day = as_date(as_of), calendar_date("order_date")
    units = (orders.filter((day < end) & (day >= F.date_sub(end, YEAR_DAYS))).groupBy("product_id")
             .agg(F.sum("quantity").alias("year_units"),
                  F.sum(F.when(day >= F.date_sub(end, PERIOD_DAYS), F.col("quantity"))).alias("recent_units")))
    sold = products.select("product_id").join(units, "product_id", "left").select(
        "product_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("year_units", "recent_units")])
    catalog = Window.partitionBy()  # one row per catalog product
    level = F.try_divide(F.sum("recent_units").over(catalog), F.sum("year_units").over(catalog))
    expected = F.coalesce(level * F.col("year_units"), F.lit(0.0))
    return sold.select("product_id", "recent_units", F.greatest(
        F.lit(0.0), recent_weight * F.col("recent_units") + (1 - recent_weight) * expected).alias("forecast_units"))

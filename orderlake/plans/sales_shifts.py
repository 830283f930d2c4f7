"""Weeks from which a product sells at a lastingly different level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.time import calendar_date

STRETCHES = T.ArrayType(T.StructType([
    T.StructField("first", T.IntegerType()), T.StructField("weeks", T.IntegerType()), T.StructField("mean_units", T.DoubleType())]))


def split_levels(units: np.ndarray, shortest: int = 4) -> list[list[tuple[int, int, float]]]:
    """(first week, length, mean) of every row's stretches of steady level.

    Each row of ``units`` is cut where the squared distances to the stretches' means, plus a price per stretch of
    3 ln(n) times the noise between neighbouring weeks, are smallest.  All rows are searched together, so a step works
    on arrays: the best cuts up to each week follow from the best cuts up to every earlier week.
    """
    rows, n = units.shape
    price = 3 * np.log(n) * np.square(np.diff(units, axis=1)).mean(axis=1) / 2 if n > 1 else np.ones(rows)
    # Without noise a row is constant and any positive price keeps it whole.
    price = np.where(price > 0, price, 1.0)[:, None]
    level = units - np.round(units.mean(axis=1, keepdims=True))
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (level, level ** 2))
    best, start = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), dtype=int)
    best[:, 0] = 0
    shortest = min(shortest, n)
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[:, [end]] - squares[:, begin] - (sums[:, [end]] - sums[:, begin]) ** 2 / (end - begin)
        cost = best[:, begin] + spread + price
        start[:, end] = cost.argmin(axis=1)
        best[:, end] = cost.min(axis=1)
    found = []
    for row in range(rows):
        end, stretches = n, []
        while end > 0:
            first = int(start[row, end])
            stretches.append((first, end - first, float(units[row, first:end].mean())))
            end = first
        found.append(stretches[::-1])
    return found


@F.pandas_udf(STRETCHES)
def _stretches(units: pd.Series) -> pd.Series:
    if units.empty:
        return pd.Series([], dtype=object)
    return pd.Series([[{"first": f, "weeks": w, "mean_units": m} for f, w, m in own]
                      for own in split_levels(np.stack(units.to_list()).astype(float))])


def product_sales_shifts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's stretches of at least four weeks with a steady level of weekly units.

    Only whole weeks from Monday to Sunday between the first and the last order count; weeks without sales count as 0.
    A product without a shift has one row; without a whole week there are no rows.  Orders are summed per product and
    week before anything else, so Python sees one short array per product.
    """
    day = calendar_date("order_date")
    first, last = orders.agg(F.min(day), F.max(day)).first()
    if first is None:
        first = last = dt.date(2000, 1, 1)
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    n = max(0, ((last - monday).days + 1) // 7)
    week = F.floor(F.datediff(day, F.lit(monday)) / 7).cast("int")
    sold = (orders.filter(F.col("product_id").isNotNull()).groupBy("product_id", week.alias("week"))
            .agg(F.sum("quantity").alias("units")).filter(F.col("week").between(0, n - 1) & F.col("units").isNotNull())
            .groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold")))
    weekly = F.transform(F.sequence(F.lit(0), F.lit(max(n - 1, 0))), lambda w: F.coalesce(F.col("sold")[w], F.lit(0)))
    every = products.select("product_id").filter(F.lit(n > 0)).join(sold, "product_id", "left")
    return (every.select("product_id", F.inline(_stretches(weekly)))
            .select("product_id", F.date_add(F.lit(monday), F.col("first") * 7).alias("start_week"), "weeks", "mean_units"))

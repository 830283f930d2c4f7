"""Customer scores for choosing whom to address."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, row_count, zero_if_null_money
from orderlake.functions.time import as_date, calendar_date
from orderlake.schemas import MONEY_SUM

SCORES = 5
_BAND = 1000

#: Days since the last order at which return rates are told apart.
AGE_BANDS = [30, 90, 180, 365]


def _score_limits(values: DataFrame) -> DataFrame:
    """(measure, limits) from (measure, value): the value at each fifth of the sorted rows.

    A value's score is 1 plus the number of limits below it.  Rows are counted per distinct value, then
    per band of ``_BAND`` units; running counts go over the bands and within each band, so no window
    holds a whole measure, however many customers there are.
    """
    counts = values.groupBy("measure", "value", F.floor(F.col("value") / _BAND).alias("band")).agg(
        row_count().alias("n"))
    by_band = Window.partitionBy("measure").orderBy("band")
    bands = (counts.groupBy("measure", "band").agg(F.sum("n").alias("in_band"))
             .withColumn("before", F.sum("in_band").over(by_band) - F.col("in_band"))
             .withColumn("rows", F.sum("in_band").over(Window.partitionBy("measure"))))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("measure", "band").orderBy("value"))
    reached = counts.join(bands, ["measure", "band"]).withColumn("upto", upto)
    return reached.groupBy("measure").agg(F.array(*[
        F.min(F.when(F.col("upto") * SCORES >= F.col("rows") * k, F.col("value"))) for k in range(1, SCORES)
    ]).alias("limits"))


def customer_rfm_scores(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every customer's recency, order count and spend, each with a score from 1 (worst) to 5 (best).

    The score is 1 plus the whole part of five times the share of customers who do strictly worse, so equal
    values score alike.  Days are counted from the latest order's date to ``as_of``; no total counts as 0.
    """
    customers = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.date_diff(as_date(as_of), calendar_date(F.max("order_date"))).alias("recency_days"),
                      row_count().alias("order_count"),
                      zero_if_null_money(money_sum("total")).alias("total_spent")))
    better = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("order_count"),
              "monetary_score": F.col("total_spent")}
    measures = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast(MONEY_SUM).alias("value"))
                                   for name, value in better.items()]))
    limits = (_score_limits(customers.select(measures.alias("m")).select("m.*"))
              .agg(F.map_from_entries(F.collect_list(F.struct("measure", "limits"))).alias("limits")))

    def score(name: str, value: Column) -> Column:
        return (1 + F.size(F.filter(F.col("limits")[name], lambda limit: limit < value.cast(MONEY_SUM)))).cast("int")

    scores = [score(name, value).alias(name) for name, value in better.items()]
    return (customers.crossJoin(F.broadcast(limits))  # one row
            .select("customer_id", "recency_days", "order_count", "total_spent", *scores))


def _history(orders: DataFrame, cutoff: Column, days: int) -> DataFrame:
    """Customers with an order before ``cutoff``: order count and age bands, and whether they ordered again
    in the ``days`` from ``cutoff`` on."""
    day = calendar_date("order_date")
    before = day < cutoff
    age = F.date_diff(cutoff, F.max(F.when(before, day)))
    return (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.when(before, 1)).alias("n"), age.alias("age"),
                 F.coalesce(F.bool_or(~before & (day < F.date_add(cutoff, days))), F.lit(False)).alias("returned"))
            .filter("n > 0")
            .select("customer_id", "returned", F.least(F.floor(2 * F.log2("n")), F.lit(40)).alias("count_band"),
                    F.size(F.filter(F.array(*map(F.lit, AGE_BANDS)), lambda limit: limit < F.col("age"))).alias("age_band")))


def customer_return_scores(orders: DataFrame, cutoff: str | dt.date, days: int = 92) -> DataFrame:
    """How likely each customer is to order within ``days`` from ``cutoff``, and whether they did.

    The score is the share of customers like them who came back in the ``days`` before ``cutoff``: alike in
    number of orders, then in the age of the last one.  Rates of small groups lean on the wider group's (weight of
    10 customers for order counts, 50 for ages).  Only orders before ``cutoff`` enter a score; with none to learn
    from, it is 0.5.
    """
    end = as_date(cutoff)
    past = _history(orders.filter(calendar_date("order_date") < end), F.date_sub(end, days), days)
    groups = past.groupBy("count_band", "age_band").agg(row_count().alias("n"),
                                                        F.count(F.when(F.col("returned"), 1)).alias("back"))
    everyone, alike = Window.partitionBy(), Window.partitionBy("count_band")  # at most 41 x 5 rows
    overall = F.sum("back").over(everyone) / F.sum("n").over(everyone)
    by_count = (F.sum("back").over(alike) + 10 * overall) / (F.sum("n").over(alike) + 10)
    rates = (groups.withColumn("overall", overall).withColumn("by_count", by_count)
             .withColumn("rate", (F.col("back") + 50 * F.col("by_count")) / (F.col("n") + 50)))
    fine = F.broadcast(rates.select("count_band", "age_band", "rate"))
    coarse = F.broadcast(rates.groupBy("count_band").agg(F.first("by_count").alias("by_count")))
    base = F.broadcast(rates.agg(F.max("overall").alias("overall")))
    return (_history(orders, end, days).join(fine, ["count_band", "age_band"], "left").join(coarse, "count_band", "left")
            .crossJoin(base)  # one row
            .select("customer_id", "returned", F.coalesce("rate", "by_count", "overall", F.lit(0.5)).alias("score")))

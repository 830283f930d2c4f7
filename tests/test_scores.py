"""Learned scores and forecasts: quality against plain rankings, and no look into the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans.forecast import product_demand_forecast
from orderlake.plans.scores import customer_return_scores, customer_rfm_scores
from orderlake.schemas import ORDERS, PRODUCTS
from orderlake.sources.tables import read_table


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.1", "store_orders").cache()


def _ranking_share(frame, score):
    """Share of (returned, not returned) pairs that ``score`` puts in order, ties as half."""
    ranks, back = frame[score].rank(), frame["returned"].sum()
    return (ranks[frame["returned"]].sum() - back * (back + 1) / 2) / (back * (len(frame) - back))


def test_return_scores_rank_and_are_calibrated(orders):
    cutoff = dt.date(2024, 3, 1)
    counts = orders.filter(F.col("order_date") < F.lit(cutoff)).groupBy("customer_id").count()
    frame = customer_return_scores(orders, cutoff).join(counts, "customer_id").toPandas()
    assert frame["score"].between(0, 1).all()
    assert _ranking_share(frame, "score") >= _ranking_share(frame, "count") - 0.01
    assert abs(frame["score"].mean() - frame["returned"].mean()) < 0.05


def test_return_scores_ignore_later_orders(orders):
    past = orders.filter("order_date < '2024-03-01'")
    scores = [{r.customer_id: r.score for r in customer_return_scores(o, "2024-03-01").collect()} for o in (orders, past)]
    assert scores[0] == scores[1]


def test_forecast_beats_recent_units_without_later_orders(spark, data_dir, orders):
    products = read_table(spark, f"{data_dir}/sf0.1", "products")
    found = product_demand_forecast(orders.filter("order_date < '2024-05-04'"), products, "2024-05-04")
    assert sorted(found.collect()) == sorted(product_demand_forecast(orders, products, "2024-05-04").collect())
    sold = (orders.filter("order_date >= '2024-05-04' and order_date < '2024-06-01'").groupBy("product_id")
            .agg(F.sum("quantity").alias("sold")))
    frame = found.join(sold, "product_id", "left").toPandas().fillna({"sold": 0})
    assert len(frame) == products.count()
    assert (frame.forecast_units - frame.sold).abs().sum() < 0.9 * (frame.recent_units - frame.sold).abs().sum()


def test_empty_tables(spark):
    none = spark.createDataFrame([], ORDERS)
    assert customer_return_scores(none, "2024-03-01").count() == customer_rfm_scores(none, "2024-05-31").count() == 0
    catalog = spark.createDataFrame([(1, "Lamp", None, None)], PRODUCTS)
    assert [tuple(r) for r in product_demand_forecast(none, catalog, "2024-05-04").collect()] == [(1, 0, 0.0)]

"""Boosted trees with isotonic calibration, for dense features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 20
DEPTH = 3


def in_calibration(key: str) -> Column:
    """True for a third of all rows, by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("calibrate")), F.lit(3)) == 0


def fit_calibrated_trees(sample: DataFrame, features: list[str], calibrates: Column, label: str = "label",
                         positive_share: float | None = None, weight: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """Fit on a table of bounded size and return a function that adds the column ``score``, a probability.

    Rows where ``calibrates`` holds calibrate the trees' scores, the others grow the trees.  Where the
    table holds only one class, or none, the score is that class's value (0 for none).
    ``positive_share`` weighs the calibration rows back to the share of positives in the
    whole data, if the table is a sample drawn per class.  ``weight`` names a column that tells how many
    equal rows a row stands for.
    """

    def with_vector(rows: DataFrame) -> DataFrame:
        values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])
        return rows.withColumn("_features", array_to_vector(values))

    rows = with_vector(sample).select(
        "_features", F.col(label).cast("double").alias("_label"),
        calibrates.alias("_calibrates"), (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_rows"),
    ).coalesce(4).checkpoint()
    sizes = {(bool(c), y): n for c, y, n in rows.groupBy("_calibrates", "_label").agg(F.sum("_rows")).collect()}
    classes = {y for _, y in sizes}
    if len(classes) < 2 or any((c, y) not in sizes for c in (True, False) for y in classes):
        constant = max(classes, key=lambda y: sum(n for (_, own), n in sizes.items() if own == y), default=0.0)
        return lambda data: data.withColumn("score", F.lit(constant))
    learner = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_class",
                            maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=7)
    learner.setRawPredictionCol("_raw").setProbabilityCol("_chance")
    if weight:
        learner.setWeightCol("_rows")
    trees = learner.fit(rows.filter(~F.col("_calibrates")))
    chance = vector_to_array(F.col("_chance"))[1]
    share = F.lit(1.0)
    if positive_share is not None:
        own = sizes[True, 1.0] / (sizes[True, 1.0] + sizes[True, 0.0])
        share = F.when(F.col("_label") == 1, positive_share / own).otherwise((1 - positive_share) / (1 - own))
    curve = IsotonicRegression(featuresCol="_chance_of_one", labelCol="_label", weightCol="_weight",
                               predictionCol="score").fit(
        trees.transform(rows.filter("_calibrates")).select(
            chance.alias("_chance_of_one"), "_label", (share * F.col("_rows")).alias("_weight")))

    def score(data: DataFrame) -> DataFrame:
        scored = trees.transform(with_vector(data)).withColumn("_chance_of_one", chance)
        return curve.transform(scored).drop("_features", "_raw", "_chance", "_class", "_chance_of_one")

    return score

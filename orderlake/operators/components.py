"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns ``a``, ``b``); the smallest node names a component.

    Every round takes the smallest label next to each node and then the label's own label,
    so the number of rounds follows the logarithm of the longest path.  Rounds are cut by
    ``checkpoint()``, which survives lost executors.  An empty edge list gives no rows.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        heads = labels.select(F.col("node").alias("label"), F.col("component").alias("head"))
        stepped = nearer.join(heads, "label").select(
            "node", "before", F.least("label", "head").alias("component")).checkpoint()
        labels = stepped.select("node", "component")
        if stepped.filter("component <> before").isEmpty():
            return labels

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); a component is named by its least node.

    In each round a node takes the least label among its neighbours and then the label of
    the node so named, which halves the way that labels still have to go.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
                .join(labels, F.col("a") == F.col("node"))
                .select("node", F.least("component", "near").alias("component"), F.col("component").alias("before")))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("ahead"))
        moved = materialize(near.join(ahead, "component", "left").select(
            "node", F.least("component", "ahead").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels

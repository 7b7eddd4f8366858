"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of a link (a, b); a component is named by its smallest node.

    Each round gives a node the smallest label around it and then the label of
    that label, which shortens long chains by half.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both = staged(both, "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("component").alias("jump"))
        moved = staged(lower.join(of_label, "label", "left").select("node", "old", F.least("label", "jump").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels

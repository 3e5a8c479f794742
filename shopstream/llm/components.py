"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with the smallest node of its component: (node, component).

    In each round a node takes the smallest label among its neighbours and then
    the label of that label, so long chains shrink by more than half a round.
    Rounds go on until no label changes.  Labels are stored after each round,
    and only the number of changes reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "component-links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    labels = stored(labels, "component-labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hop = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("beyond"))
        step = stored(hop.join(jump, "new").select("node", "old", F.least("new", "beyond").alias("component")),
                      "component-labels")
        labels = step.select("node", "component")
        if step.where("old != component").isEmpty():
            return labels

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a, b`` of longs).

    The component is the smallest node that can be reached. In each round a node takes the
    smallest label among its neighbours and then the label of that label, so long chains
    shrink quickly. Each round's labels are checkpointed.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        least = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("onward"))
        moved = least.join(onward, "next").select("node", F.least("next", "onward").alias("component"),
                                                  (F.least("next", "onward") != F.col("component")).alias("changed")).checkpoint()
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels

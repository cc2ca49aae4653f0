"""Connected components of undirected graphs held as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import stored


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` for every node of the graph; nodes of one connected
    component share the root, their smallest node. A link from a node to itself
    names a node that may have no other link.

    Each pass hands every node the smallest root around it and then follows that
    root to its own, so the passes grow with the logarithm of a component's
    length. Labels are stored after each pass: a checkpoint would keep Spark's estimate
    of the joined size, which multiplies from pass to pass until it fills the memory."""
    both = links.select(F.col(left).alias("a"), F.col(right).alias("b"))
    both = stored(both.union(both.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("seen"))
        closer = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.least("root", "seen").alias("root"), F.col("root").alias("old")))
        roots = labels.select(F.col("node").alias("r"), F.col("root").alias("up"))
        moved = stored(closer.join(roots, closer["root"] == roots["r"])
                       .select("node", F.least("root", "up").alias("root"), "old"), "labels")
        labels = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return labels

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the smallest node it can reach.

    Each pass takes the smallest label among a node's neighbours and then the label of that
    label, so the number of passes grows with the logarithm of the longest path.  Labels are
    stored between passes; both sides of every join are then plain shuffles, which adaptive
    execution splits where one node has very many links.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.select(a, b).union(links.select(b, a)).where(a != b).distinct())
    labels = stored(edges.groupBy(a.alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(a.alias("node"))
            .agg(F.min("component").alias("near"))
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("jump"))
        following = stored(
            labels.join(near, "node", "left")
            .join(jump, "component", "left")
            .select("node", F.least("component", "near", "jump").alias("component"), F.col("component").alias("was"))
        )
        changed = following.where(F.col("component") != F.col("was")).limit(1).count()
        labels = following.select("node", "component")
        if not changed:
            return labels

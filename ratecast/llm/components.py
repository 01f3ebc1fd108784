"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """For every ``node`` in the links (``a``, ``b``: long) its ``component``, the smallest node that links lead to.

    Each round gives a node the smallest label around it and then that label's own
    label, so distances shrink by half or more.  A node with very many links is
    aggregated before the shuffle.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where(F.col("a") != F.col("b")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        target = labels.select(F.col("node").alias("to"), F.col("component").alias("further"))
        step = cut_lineage(lower.join(target, F.col("new") == F.col("to"), "left").select("node", "old", F.least("new", "further").alias("component")))
        labels = step.select("node", "component")
        if step.where(F.col("old") != F.col("component")).isEmpty():
            return labels

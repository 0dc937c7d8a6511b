"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def _follow(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree, doubling the distance covered each time."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = stored(parents.join(up, "parent").select("node", F.col("above").alias("parent"),
                                                           (F.col("above") != F.col("parent")).alias("moved")), "roots")
        if parents.where("moved").isEmpty():
            return parents.drop("moved")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (a, b).

    Each round hooks all nodes to their smallest neighbour and contracts the trees, which at least
    halves the nodes left, however long the chains are."""
    labels = None
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        around = links.union(links.select("b", "a"))
        parents = _follow(around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("parent")))
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.withColumnRenamed("node", "component")
            labels = stored(labels.join(moved, "component", "left")
                            .select("node", F.coalesce("parent", "component").alias("component")), "labels")
        ends = [parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_root")) for c in "ab"]
        rooted = links.join(ends[0], "a").join(ends[1], "b")
        links = stored(rooted.where("a_root <> b_root").select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                       .distinct(), "links")
        if links.isEmpty():
            return labels

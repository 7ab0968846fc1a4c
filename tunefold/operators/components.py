"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (columns ``a``, ``b``).

    In every round each node joins its smallest neighbour and the links are
    redrawn between those, so at least half of the still linked nodes go. Each
    round's tables are written: a lost executor costs one round at most, and
    joins on a node with very many links can be split.
    """
    edges = written(_between_distinct(links.select("a", "b")), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = written(both.groupBy(F.col("a").alias("child")).agg(F.least(F.col("a"), F.min("b")).alias("parent")), "parents")
        labels = (
            labels.join(parents, F.col("component") == F.col("child"), "left")
            .select("node", F.coalesce("parent", "component").alias("component"))
        )
        first, second = parents.toDF("a", "low"), parents.toDF("b", "high")
        edges = written(_between_distinct(edges.join(first, "a").join(second, "b").select(F.col("low").alias("a"), F.col("high").alias("b"))), "links")
    return labels


def _between_distinct(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

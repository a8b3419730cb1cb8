"""Connected components of a table of links, by alternating star contraction.

Each step points nodes to the smallest neighbour seen (Kiveris et al., 2014). Links
stay in Spark tables; every step is written to the shared folder, which cuts its lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node either points to one other node or is only pointed to."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
    ends = ends.union(pairs.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1 AND out > 0").isEmpty()


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` (the component's smallest node) for every node of ``links`` (``a, b``).

    Repeated links are harmless; a link of a node to itself is ignored. ``store`` writes a table and reads it back.
    """
    pairs = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _are_stars(pairs):
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # Larger neighbours of each node go to the smallest; then the node itself and its smaller ones do.
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        pairs = store(pairs.where("a != b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        lower = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = store(lower.union(least).where("a != b").distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())


def joined_components(groups: DataFrame, links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``groups``, a stored result of :func:`connected_components`, after more ``links``.

    Only the components that the new links join are worked on, each as one node.
    """
    for end in ("a", "b"):
        of = groups.select(F.col("node").alias(end), "component")
        links = links.join(of, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = store(connected_components(links, store))
    renamed = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("now")), "component", "left")
    return renamed.select("node", F.coalesce("now", "component").alias("component")).union(joined.join(groups, "node", "left_anti"))

"""Connected components of a link table, for links of any length and hubs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node it touches."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("_low"))
    return (
        both.join(smallest, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("_low", "high").alias("low"))
        .distinct()
    )


def _to_smallest_parent(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("_low"))
    return (
        edges.join(smallest, "high")
        .select(F.explode(F.array("high", "low")).alias("high"), F.col("_low").alias("low"))
        .where(F.col("high") != F.col("low"))
        .distinct()
    )


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points at one root, and no root points on."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable. Alternating the two star steps
    shortens every path, so the rounds grow with the logarithm of the longest
    chain; the loop ends only when every component is a star round its smallest node. A hub is reduced by
    partial aggregates and its links stay separate rows, so no task has to hold
    a whole component. Links to null or to the node itself are ignored.
    """
    edges = cut_lineage(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )

    while not _all_stars(edges):
        edges = cut_lineage(_to_smallest_parent(_to_smallest_neighbour(edges)))
    roots = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)

"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.session import reliable_checkpoint


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    Alternates two rewritings of the edge list until it no longer changes: first
    larger neighbours of a node are linked to its smallest neighbour, then the
    smaller ones. Every step is a minimum per node and a join, so no
    neighbourhood is gathered in one place. Edges to null and to the node itself
    are ignored.
    """
    pairs = reliable_checkpoint(
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())

    def summary(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    seen = summary(pairs)
    while seen[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (both.where("v > u").join(lowest, "u").where("v != m")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(lowest, "u")
        pairs = reliable_checkpoint(
            joined.select("u", F.col("m").alias("v"))
            .unionByName(joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct())
        now = summary(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: links move towards the smallest neighbour.

    Both steps use only a minimum per node and a join, so no node's neighbours are ever gathered.
    """
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .where("u != v").distinct())
    nearest = large.groupBy("u").agg(F.min("v").alias("m"))
    return (large.join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(nearest.select("u", F.col("m").alias("v"))).where("u != v").distinct())


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest node.

    Nodes are integers; links have no direction, and links from a node to itself count for
    nothing. Null ends are ignored. Every round is written to the shared folder.
    """
    now = stored(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen, now = state, stored(_stars(now), "components")

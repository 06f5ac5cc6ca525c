"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_common_keys, stored


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it (or itself)."""
    both = links.union(links.select("low", "high")).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least"), F.count("*").alias("links"))
    return (join_common_keys(both, least, "node", "links", 2 * total).filter("next > node")
            .select(F.col("next").alias("high"), F.least("node", "least").alias("low")))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("links"))
    moved = (join_common_keys(links, least, "high", "links", total).filter("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return least.select("high", F.col("least").alias("low")).union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type; order, repeats and links of
    a node to itself do not matter, and links with a NULL end are ignored.
    Returns ``node, component`` with one row per node that has a link to another.

    Alternates two star contractions until the links stop changing, which takes
    a number of passes that grows with the logarithm of the longest chain.  Each
    pass is a plain aggregation and join over the links and is stored, and nodes with
    many links are joined by broadcast, so neither the driver nor one task ever holds
    a component or all links of a node.
    """
    a, b = links.columns
    current = stored(links.filter(F.col(a) != F.col(b))
                     .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct())
        seen = state
        current = stored(_small_star(_large_star(current, state[0]), state[0]), "links")

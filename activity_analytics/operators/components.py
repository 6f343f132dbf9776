"""Connected components of a table of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import staged


def _hang_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's neighbours (those above it, or those below and itself) to its smallest neighbour.

    The smallest neighbour comes from an aggregate and a join, so that a node
    with very many neighbours is never gathered in one place.
    """
    if larger:
        both = links.union(links.select(F.col("v"), F.col("u"))).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        moved = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        low = down.groupBy("u").agg(F.min("v").alias("low"))
        moved = (down.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low.select("u", F.col("low").alias("v"))))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(u, v)``; a component is named by its smallest node.

    Alternates the two relinking steps of Kiveris et al. (2014) until nothing
    changes, which takes a number of rounds logarithmic in the longest chain.
    An empty table of links gives an empty result.
    """
    current = staged(links.select("u", "v").where("u <> v").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
        before = state
        current = staged(_hang_on_smallest(_hang_on_smallest(current, True), False), "links")
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component"), F.col("component")).distinct())

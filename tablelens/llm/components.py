"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    ``links`` has two columns of one orderable type; direction, repeats, loops
    and rows with a null do not matter, and an empty table gives an empty one.

    Each step points a node's larger neighbours, then its smaller ones, at the
    smallest neighbour. Links only ever move towards their component's smallest
    node, so the table never outgrows the input and ends as one star for each
    component, after a number of steps that is logarithmic in practice. Every
    step is written to shared storage, which also keeps the plan short.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    stars = saved(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .filter(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
    )
    before = None
    while (state := _digest(stars)) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
        lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
        outward = (
            both.join(lowest, "node")
            .filter(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("lowest").alias("component"))
            .distinct()
        )
        outward = saved(outward)
        nearest = outward.groupBy("node").agg(F.min("component").alias("lowest"))
        inward = (
            outward.join(nearest, "node")
            .filter(F.col("component") != F.col("lowest"))
            .select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        )
        stars = saved(inward.union(nearest).distinct())
    return stars.union(stars.select("component", "component").distinct())


def _digest(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    key = F.xxhash64("node", "component")
    return tuple(stars.agg(F.count("*"), F.bit_xor(key), F.sum(key.cast("decimal(38,0)"))).first())

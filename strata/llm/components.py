"""Connected components of links between 64-bit node ids, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from strata.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds `least`, the smallest id among a node `u` and its neighbours `v`."""
    least = edges.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("least"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node id reachable) of every node in a link `a`, `b`.

    Alternates large-star and small-star steps: each node hangs its larger, then its smaller
    neighbours on the smallest one, until the links form one star per component. That takes
    a number of steps that grows with the logarithm of the longest chain of links.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        small = _with_least(large)
        seen = Observation()
        edges = stored(small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .unionByName(small.select("u", F.col("least").alias("v"))).where("u != v").distinct()
                       .observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")), "links")
        now = seen.get
        if now == state or not now.get("n"):
            break
        state = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.storage import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node that has a link; ``root`` is the smallest node it reaches.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then every node hands its smaller
    neighbours to the smallest of them.  The number of rounds grows with the
    logarithm of the longest chain.  Links stay in tables throughout, and each
    minimum is aggregated before its shuffle, so a node with very many links
    is no burden on one task.  Loops and repeated links are ignored.
    """
    edges = saved(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links"
    )
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select(F.col("u").alias("n"), F.col("v").alias("m")).unionAll(edges.select("v", "u"))
        least = both.groupBy("n").agg(F.min("m").alias("m0")).select("n", F.least("n", "m0").alias("m0"))
        large = both.join(least, "n").where("m > n").select(F.col("m").alias("u"), F.col("m0").alias("v"))
        large = saved(large.distinct(), "links")
        smallest = large.groupBy("u").agg(F.min("v").alias("v0"))
        small = large.join(smallest, "u").where("v > v0").select(F.col("v").alias("u"), F.col("v0").alias("v"))
        edges = saved(small.unionAll(smallest.select("u", "v0")).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

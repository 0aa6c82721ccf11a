"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (a, b: numbers or texts), root being the smallest
    node that can be reached.

    Works by alternating star contraction: each round hangs every node's larger neighbours, then its
    smaller ones, below the smallest it knows, until nothing moves. Chains shrink by a constant
    factor a round, and a node with very many neighbours is only ever a join key, never a list.
    Every round is checkpointed to the shared folder, so a lost executor costs one round at most.
    Loops and null ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        pairs = small.select("e.u", F.col("e.m").alias("v")).where("u > v").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(pairs.select("v", "v").distinct())

"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.llm.storage import keep


def _hang(pairs: DataFrame) -> DataFrame:
    """Hang every node's partners, and the node, on the least of them.

    The least partner is taken before the join, with partial sums per task, so
    a node with a third of all edges is split like any skewed join key.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    joined = pairs.join(least, "u")
    return joined.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
                                           F.struct("u", F.col("least").alias("v")))).alias("e")).select("e.*")


def components(edges: DataFrame) -> DataFrame:
    """Each linked node's component: ``edges`` has long columns ``u`` and ``v``; returns ``node``, ``component``.

    The component is the least node reachable.  Every round first hangs larger
    neighbours, then smaller ones, on the least neighbour; the number of rounds
    grows with the logarithm of a component's diameter.  Nodes without an edge to
    another node are absent.
    """
    down = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    state, now = None, keep(down)
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = mark
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        large = (now.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(now.join(least, "u").where("least < u").select("u", F.col("least").alias("v"))))
        large = large.where("u > v").distinct()
        now = keep(_hang(large).where("u > v").distinct())

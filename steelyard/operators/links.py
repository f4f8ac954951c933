"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the least node that it reaches, of every node in ``links`` (long ``a`` and ``b``).

    In each round a node takes the least group among its neighbours, and then that
    group's own group, so a chain's length about halves.  Nodes linked only to
    themselves are groups of one.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    now = both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")).select(F.col("a").alias("node"), "group")
    state = None
    while True:
        now = now.checkpoint()
        # Groups only ever fall, so their sum stands still exactly when they do.
        mark = now.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if mark == state:
            return now
        state = mark
        near = (both.join(now.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("group").alias("near"))
                .join(now.withColumnRenamed("node", "a"), "a").select(F.col("a").alias("node"), F.least("near", "group").alias("via")))
        now = near.join(now.withColumnRenamed("node", "via"), "via").select("node", "group")

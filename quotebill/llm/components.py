"""Connected components of a link table, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import checkpointed


def _stars(edges: DataFrame) -> DataFrame:
    """One round of the large-star and small-star steps on edges (u, v) with u > v: every
    node is hung under the smallest node that it or its neighbours know."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``, a table of node pairs in the
    bigint columns ``a`` and ``b``; ``component`` is the smallest node reachable.

    Rounds are logarithmic in practice; each is saved to the shared checkpoint folder.
    Pairs with a null end or two equal ends link nothing. An empty table gives no rows.
    """
    edges = checkpointed(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()

    before = state(edges)
    while before[0]:
        edges = checkpointed(_stars(edges))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )

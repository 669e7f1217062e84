"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.where("low > node").join(least, "node")
            .select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (links.join(least, "node").where("low != least")
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, low)``: the smallest node reachable from every node that is not itself the smallest.

    Nodes are integers. Rounds grow with the logarithm of the longest chain;
    each one is written to the checkpoint folder, and only its row count and
    checksum come to the driver. Null ends and links of a node to itself are
    ignored. The joins are on a node with its own minimum, one row, so a node
    with very many links is split by adaptive execution.
    """
    now = checkpointed(links.where(f"{a} != {b}")
                .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now
        state = mark
        now = checkpointed(_small_star(_large_star(now)))

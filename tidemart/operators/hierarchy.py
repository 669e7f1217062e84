"""Transitive closure of parent links (category and organisation trees).

The walk is a breadth-first self-join: each round extends every open path
by one parent link, drops (node, ancestor) pairs already found, and stops
when no path can be extended. Rounds equal the tree depth; every round is
checkpointed so lineage stays short however deep the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import checkpointed

def closure(nodes: DataFrame) -> DataFrame:
    """``nodes(id, parent)`` -> ``(id, ancestorId, depth)`` for every ancestor at any depth.

    A parent with no node row ends the walk. On a cycle the walk ends before
    it comes back to its start, and each pair is kept with its smallest depth.
    """
    links = nodes.select(F.col("id").alias("_child"), F.col("parent").alias("_parent")).where(
        F.col("_parent").isNotNull() & (F.col("_parent") != F.col("_child")))
    known = nodes.select(F.col("id").alias("_known"))
    links = links.join(known, F.col("_parent") == F.col("_known"), "left_semi")
    frontier = links.select(F.col("_child").alias("id"), F.col("_parent").alias("ancestorId"),
                            F.lit(1).alias("depth")).dropDuplicates(["id", "ancestorId"])
    frontier = checkpointed(frontier)
    found = frontier
    while frontier.limit(1).count() > 0:
        step = (frontier.join(links, F.col("ancestorId") == F.col("_child"))
                .select("id", F.col("_parent").alias("ancestorId"), (F.col("depth") + 1).alias("depth"))
                .where("id != ancestorId")
                .dropDuplicates(["id", "ancestorId"]))
        step = checkpointed(step.join(found, ["id", "ancestorId"], "left_anti"))
        found = checkpointed(found.unionByName(step))
        frontier = step
    return found

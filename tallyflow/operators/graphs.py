"""Trees and groups of linked things, as rounds of joins.

No node's neighbours are ever gathered in one place, so a node that holds a
third of all links is one key of a join, which adaptive execution splits. The
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import InterimTables


def tree_positions(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """(node, parent, level, below) for each row of ``nodes``, whose ``node`` is unique.

    ``level`` is the number of steps up to a node without a parent, and
    ``below`` how many nodes have this one above them, at any distance. Every
    parent that is not null must be a node. Both numbers are null for nodes
    whose way up never ends, because it runs in a circle.

    Each round doubles the distance that every node looks up (``up``) and down
    (``size``): the nodes less than 2d below a node are those less than d below
    it, and those less than d below the nodes that are d below it.
    """
    tables = InterimTables(nodes.sparkSession, "tree")
    top = F.col(parent).isNull()
    state = tables.save("state", nodes.select(
        F.col(node).alias("node"), F.col(parent).alias("parent"), F.col(parent).alias("up"),
        F.when(top, 0).otherwise(1).alias("level"), F.lit(1).cast("long").alias("size")))
    climbing, before = state.where("up IS NOT NULL").count(), None
    # While a tree is not climbed, some node reaches its top in each round; circles never do.
    while climbing and climbing != before:
        jumps = state.select(F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("level").alias("more"))
        gains = state.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
            F.sum("size").alias("gain"))
        # Settled nodes pass by the join: their null keys would all meet in one task.
        moved = state.join(jumps, "up").select(
            "node", "parent", F.col("next").alias("up"),
            (F.col("level") + F.col("more")).alias("level"), "size")
        state = tables.save("state", state.where("up IS NULL").unionByName(moved)
                            .join(gains, "node", "left").withColumn(
                                "size", F.col("size") + F.coalesce("gain", F.lit(0))).drop("gain"))
        climbing, before = state.where("up IS NOT NULL").count(), climbing
    known = F.col("up").isNull()
    return state.select(F.col("node").alias(node), F.col("parent").alias(parent),
                        F.when(known, F.col("level")).alias("level"),
                        F.when(known, F.col("size") - 1).alias("below"))


def _hang_neighbours(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node below the smallest of them and the node itself.

    With ``larger`` these are the neighbours above the node, else those below it and the node.
    """
    near = links.select("a", "b").union(links.select("b", "a")) if larger else \
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    moved = (near.where("b > a") if larger else near).join(lowest, "a").select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    Links count in both directions. Links with a null, and of a node with
    itself, are ignored. In turns each node's larger and smaller neighbours are
    hung below the smallest of them, until every component is a star.
    """
    tables = InterimTables(links.sparkSession, "components")
    stars = tables.save("links", links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a != b").distinct())
    state, before = None, ()
    while state != before:
        stars = tables.save("links", _hang_neighbours(_hang_neighbours(stars, True), False))
        state, before = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first(), state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())

"""Shards of near-equal size, cut out of the documents' metadata by a k-d tree.

The documents are split again and again along the metadata dimension in which
they spread most, at the place that divides their bytes in proportion to the
shards on either side, so documents of a shard resemble each other. Only a small
row of numbers for each document takes part, and every split is found from
weighted histograms that Spark sums up; the tree itself has one node for each
split. All of it is native DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.relational import with_global_position
from tallyflow.session import scratch_dir

#: A coordinate has these many bits, below them a hash that tells equal ones apart.
VALUE_BITS, HASH_BITS = 20, 31
#: Bits of a coordinate that one histogram settles: 3 make up a whole one.
STEP_BITS = 17


@dataclass
class Node:
    """Part of the metadata space that holds ``shards`` shards, numbered from ``first``."""

    first: int
    shards: int
    axis: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def leaves(self) -> list[Node]:
        return self.below.leaves() + self.above.leaves() if self.below else [self]

    def locate(self) -> Column:
        """The first shard of the leaf that a row falls into."""
        if not self.below:
            return F.lit(self.first)
        return F.when(F.col(self.axis) < self.cut, self.below.locate()).otherwise(
            self.above.locate())


def coordinates(docs: DataFrame, dimensions: Sequence[str], tie: Column) -> dict[str, Column]:
    """A whole number ``axis0``, ``axis1``, ... for each dimension, with ``tie`` in its low bits.

    Numbers are scaled between their least and greatest value, texts are placed
    by a checksum, and nulls come first.
    """
    kinds = dict(docs.dtypes)
    values = [F.crc32(F.col(d).cast("binary")) if kinds[d] == "string" else
              F.col(d).cast("double") for d in dimensions]
    ends = docs.agg(*[f(v).alias(f"{n}{i}") for i, v in enumerate(values)
                      for n, f in (("low", F.min), ("high", F.max))]).first()
    axes = {}
    for i, value in enumerate(values):
        low, high = ends[f"low{i}"] or 0, ends[f"high{i}"] or 0
        place = F.coalesce((value - low) / (high - low), F.lit(0)) if high > low else F.lit(0)
        axes[f"axis{i}"] = F.shiftleft(
            F.floor(place * ((1 << VALUE_BITS) - 1)).cast("long"), HASH_BITS) + tie
    return axes


def _split_level(rows: DataFrame, root: Node, axes: Sequence[str]) -> bool:
    """Split every leaf that has more than one shard; False if there was none."""
    leaves = {leaf.first: leaf for leaf in root.leaves() if leaf.shards > 1}
    placed = rows.select("size", *axes, root.locate().alias("leaf"))
    spread = placed.groupBy("leaf").agg(F.sum("size").alias("size"), *[
        (F.shiftright(F.max(a), HASH_BITS) - F.shiftright(F.min(a), HASH_BITS)).alias(a)
        for a in axes]).where(F.col("leaf").isin(list(leaves))).collect()
    goal, low = {}, {}
    for row in spread:
        leaf = leaves[row["leaf"]]
        leaf.axis = max(axes, key=lambda a: row[a])
        goal[leaf.first], low[leaf.first] = row["size"] * (leaf.shards // 2) // leaf.shards, 0
    for shift in range(VALUE_BITS + HASH_BITS - STEP_BITS, -1, -STEP_BITS) if goal else ():
        # A row for each leaf, 24 or whatever the number of shards is at most.
        state = rows.sparkSession.createDataFrame(
            [(k, axes.index(leaves[k].axis), low[k], goal[k]) for k in goal],
            "leaf int, axis int, low long, goal long")
        bins = (placed.join(F.broadcast(state), "leaf")
                .withColumn("offset", F.get(F.array(*axes), F.col("axis")) - F.col("low"))
                .where((F.col("offset") >= 0) & (F.col("offset") < 1 << shift + STEP_BITS))
                .groupBy("leaf", "goal", F.shiftright("offset", shift).alias("bin"))
                .agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("leaf").orderBy("bin"))
        reached = (bins.withColumn("upto", upto).where("upto >= goal").groupBy("leaf")
                   .agg(F.min(F.struct("bin", "upto", "size")).alias("b")).collect())
        for row in reached:
            leaf, (place, upto_there, size) = row["leaf"], row["b"]
            low[leaf] += place << shift
            goal[leaf] -= upto_there - size
            if not shift and 2 * goal[leaf] > size:
                low[leaf] += 1  # the row at the cut belongs below it
    for first, leaf in leaves.items():
        half = leaf.shards // 2
        leaf.axis, leaf.cut = leaf.axis or axes[0], low.get(first, 0)
        leaf.below, leaf.above = Node(first, half), Node(first + half, leaf.shards - half)
    return bool(leaves)


def shard_documents(docs: DataFrame, shards: int, dimensions: Sequence[str]) -> DataFrame:
    """Per row: doc_id, size, text_crc32, shard (0 to ``shards`` - 1) and slot.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none. Leaves of
    the tree are split until each holds its share of all bytes. Rows that are
    equal in a dimension are told apart by a hash of doc_id and text, so a value
    that many share is split too; only wholly equal rows stay together. ``slot``
    numbers a shard's rows without gaps. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    checksum = F.crc32(F.encode(text, "utf-8"))
    tie = F.xxhash64("doc_id", checksum).bitwiseAND((1 << HASH_BITS) - 1)
    axes = coordinates(docs, dimensions, F.col("tie"))
    path = scratch_dir(docs.sparkSession, "metadata")
    (docs.withColumn("tie", tie).select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        checksum.alias("text_crc32"), *[a.alias(n) for n, a in axes.items()])
     .write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)
    root = Node(0, shards)
    while _split_level(rows, root, list(axes)):
        pass
    placed = rows.select("doc_id", "size", "text_crc32", root.locate().alias("shard"))
    before = placed.groupBy("shard").agg(F.count("*").alias("n")).select("shard", (
        F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (with_global_position(placed, ["shard", "doc_id", "text_crc32"], "position")
            .join(F.broadcast(before), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("position") - 1 - F.col("before")).alias("slot")))


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return shard_documents(docs, 24, ["n_chars", "source", "lang", "doc_id"]).withColumn(
        "law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))

"""Reports on message topics and the groups that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans.tables import load


def consumer_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Where each group starts in every partition of its topics, and how many messages it has left.

    A group's topics are those for which it has a stored position. Where a
    partition has none, the group starts at its first message. Offsets may have
    gaps, so messages are counted.

    Messages are counted once, whatever the number of groups: the positions
    stored for a partition cut it into stretches, and a group's messages are
    those of all stretches from its own position on.
    """
    stored = positions.select("group_id", "topic", F.col("partitions").alias("partition"),
                              F.col("offset").alias("start"))
    cuts = stored.groupBy("topic", "partition").agg(F.collect_set("start").alias("cuts"))
    passed = F.array_max(F.filter("cuts", lambda c: c <= F.col("offset")))
    stretches = messages.select("topic", "partition", "offset").join(
        cuts, ["topic", "partition"], "left").groupBy(
            "topic", "partition", passed.alias("from")).agg(
                F.count("*").alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high"))
    partitions = stretches.groupBy("topic", "partition").agg(
        F.min("low").alias("low"), (F.max("high") + 1).alias("end_offset"), F.sum("n").alias("all"),
        F.collect_list(F.struct("from", "n")).alias("stretches"))
    # Without a stored position of its own, a group reads every stretch.
    left = F.aggregate(F.filter("stretches", lambda s: s["from"] >= F.col("start")),
                       F.lit(0).cast("long"), lambda total, s: total + s["n"])
    return (stored.select("group_id", "topic").distinct().join(partitions, "topic")
            .join(stored, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition",
                    F.coalesce("start", "low").alias("start_offset"), "end_offset",
                    F.when(F.col("start").isNull(), F.col("all")).otherwise(left).alias("unread")))


def run_consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return consumer_lag(load(spark, folder, "log_messages"), load(spark, folder, "offset_storage"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CONSUMER_LAG_SQL = """
WITH g AS (SELECT DISTINCT group_id, topic FROM offset_storage),
p AS (SELECT topic, "partition", min("offset") AS low, max("offset") + 1 AS end_offset
      FROM log_messages GROUP BY ALL),
s AS (SELECT g.group_id, p.topic, p."partition", coalesce(o."offset", p.low) AS start_offset,
        p.end_offset FROM g JOIN p ON g.topic = p.topic
      LEFT JOIN offset_storage o ON o.group_id = g.group_id AND o.topic = p.topic
        AND o.partitions = p."partition")
SELECT s.*, (SELECT count(*) FROM log_messages m WHERE m.topic = s.topic
             AND m."partition" = s."partition" AND m."offset" >= s.start_offset) AS unread
FROM s"""

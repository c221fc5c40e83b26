"""Folds over the nation reference table: a seeded two-level string fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.relational import fold_concat
from tallyflow.plans.tables import load


def nation_fold_concat(nations: DataFrame, seed: str = "0", bucket: str = "n_regionkey",
                       value: str = "n_nationkey") -> DataFrame:
    """Per region the seed then its nation keys in order, then the seed and the region parts."""
    return fold_concat(nations, bucket, value, seed)


def run_nation_fold_concat(spark: SparkSession, folder: str) -> DataFrame:
    return nation_fold_concat(load(spark, folder, "nation"))


NATION_FOLD_CONCAT_SQL = """
WITH b AS (SELECT n_regionkey,
             '0,' || string_agg(CAST(n_nationkey AS VARCHAR), ',' ORDER BY n_nationkey) AS part
           FROM nation GROUP BY n_regionkey)
SELECT '0,' || string_agg(part, ',' ORDER BY n_regionkey) AS value FROM b"""

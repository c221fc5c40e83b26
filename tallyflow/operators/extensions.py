"""User-defined functions: SQL-callable scalars, a mergeable mean, batch mappers.

Native expressions are always preferred; these exist for logic a user brings
along. Scalars are Arrow-batched pandas UDFs, never row-at-a-time Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
               return_type: T.DataType | str, deterministic: bool = True):
    """Register a vectorised scalar function (Series to Series) callable from SQL as ``name``."""
    udf = F.pandas_udf(fn, return_type)
    if not deterministic:
        udf = udf.asNondeterministic()
    return spark.udf.register(name, udf)


def register_char_length(spark: SparkSession, name: str = "char_length_of"):
    """Register the number of Unicode characters of a string (null stays null)."""
    def char_length(s: pd.Series) -> pd.Series:
        return s.str.len().astype("Int32")
    return scalar_udf(spark, name, char_length, T.IntegerType())


def register_salt_prefix(spark: SparkSession, buckets: int, add_name: str = "add_salt",
                         strip_name: str = "strip_salt"):
    """Register functions that prefix a key with ``<bucket>_`` and strip that prefix.

    The bucket is a stable hash of the key text and a row discriminator
    passed as the second argument, so it is the same on every retry.
    """
    import zlib

    def add(key: pd.Series, discriminator: pd.Series) -> pd.Series:
        buckets_ = [zlib.crc32(f"{k}\x00{d}".encode()) % buckets
                    for k, d in zip(key.astype(str), discriminator.astype(str))]
        return pd.Series([f"{b}_{k}" for b, k in zip(buckets_, key)], index=key.index)

    def strip(key: pd.Series) -> pd.Series:
        return key.str.split("_", n=1).str[1]

    return (scalar_udf(spark, add_name, add, T.StringType()),
            scalar_udf(spark, strip_name, strip, T.StringType()))


def average_udaf(spark: SparkSession, name: str = "mean_of"):
    """Register a mean over one numeric column as a SQL aggregate.

    Nulls are skipped, counts are 64-bit and an all-null group gives null.
    Spark evaluates it on the whole group in one task (there is no partial
    step), so use it on bounded groups, or over partial states with
    :func:`register_partial_mean`.
    """
    @F.pandas_udf(T.DoubleType())
    def mean_of(v: pd.Series) -> float | None:
        v = v.dropna()
        return None if v.empty else float(v.astype("float64").sum() / len(v))
    return spark.udf.register(name, mean_of)


def register_partial_mean(spark: SparkSession, name: str = "mean_of_partials"):
    """Register the merge step of a mean: the mean of partial ``(sum, count)`` pairs.

    Partial sums and counts come from native aggregates (with map-side
    combining) per group and salt bucket; this function then merges at most
    the number of buckets per group, so no group is ever held whole.
    """
    @F.pandas_udf(T.DoubleType())
    def mean_of_partials(total: pd.Series, count: pd.Series) -> float | None:
        n = int(count.fillna(0).astype("int64").sum())
        return None if n == 0 else float(total.fillna(0).astype("float64").sum() / n)
    return spark.udf.register(name, mean_of_partials)


def mergeable_average(df: DataFrame, col: str, by: Sequence[str] = (),
                      out: str = "avg") -> DataFrame:
    """Mean of ``col`` per ``by`` as native partial aggregates that merge.

    Also returns the group size ``count``. Values are summed as decimals, so the
    mean does not depend on how rows are split; a group with a value that ten
    decimal places can't hold, or whose sum is too large, is summed as doubles.
    """
    value = F.col(col).cast("double")
    exact = value.try_cast("decimal(38,10)")
    exact = F.when(exact.cast("double") == value, exact)
    agg = df.groupBy(*by).agg(F.sum(value).alias("__sum"), F.try_sum(exact).alias("__exact"),
                              F.count(exact).alias("__n_exact"), F.count(value).alias("__n"),
                              F.count(F.lit(1)).alias("count"))
    total = F.coalesce(F.when(F.col("__n_exact") == F.col("__n"), F.col("__exact").cast("double")),
                       F.col("__sum"))
    return agg.select(*by, "count", F.try_divide(total, F.col("__n")).alias(out))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]],
                schema: T.StructType | str) -> DataFrame:
    """Apply an iterator-of-batches function to each partition (Arrow batches).

    Useful for per-partition setup such as opening a client once per task.
    """
    return df.mapInPandas(fn, schema)


def python_mapper(fn: Callable[[str], Iterable[str]]) -> Callable[[Column], Column]:
    """Wrap a Python function from a line to its keys as a vectorised column mapper."""
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def mapper(lines: pd.Series) -> pd.Series:
        return lines.map(lambda s: None if s is None else list(fn(s)))
    return mapper


def count_with_mapper(lines: DataFrame, mapper: Callable[[Column], Column],
                      col: str = "line", key: str = "key") -> DataFrame:
    """Count the keys that ``mapper`` (line column to array of keys) emits per line."""
    keys = lines.select(F.explode(mapper(F.col(col))).alias(key))
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias("count"))

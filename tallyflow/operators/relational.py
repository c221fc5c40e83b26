"""Generic relational building blocks over DataFrames.

These are thin on purpose: each one is the Spark call a data engineer would
write, plus the null, duplicate and ordering rules the jobs rely on. None of
them collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions import salt, split_fields
from tallyflow.session import InterimTables, checkpoint_root

OrderSpec = Sequence[Column | str]


def _cols(cols: Sequence[Column | str] | Column | str) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


# ---------------------------------------------------------------- projections and filters

def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """Pick or compute columns."""
    return df.select(*exprs)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns."""
    return df.drop(*cols)


def map_values(df: DataFrame, col: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace the values of ``col`` by ``fn(col)``, keeping every other column."""
    return df.withColumn(col, fn(F.col(col)))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` (a column or SQL text) is true; null counts as false."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches a case-sensitive SQL ``LIKE`` pattern."""
    return df.where(F.col(col).like(pattern))


def filter_field_count(df: DataFrame, col: str, sep: str, n: int) -> DataFrame:
    """Rows whose ``col`` splits into exactly ``n`` fields (trailing empties dropped)."""
    return df.where(F.size(split_fields(F.col(col), sep)) == n)


def explode_tokens(df: DataFrame, col: str, sep: str = ",", out: str = "token") -> DataFrame:
    """One row per token of ``col``, repeats kept."""
    return df.select(F.explode(split_fields(F.col(col), sep)).alias(out))


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Tag each row with the index of the partition holding it."""
    return df.withColumn(name, F.spark_partition_id())


def resize(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the number of partitions; ``shuffle=False`` only merges partitions."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
    """Run SQL text over named temporary views, with bound named parameters."""
    for name, view in (views or {}).items():
        view.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)


# ---------------------------------------------------------------- joins

def inner_join(a: DataFrame, b: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join; duplicates on both sides multiply, null keys never match."""
    return a.join(b, on, "inner")


def outer_join(a: DataFrame, b: DataFrame, on: str | Sequence[str], how: str = "full") -> DataFrame:
    """Left, right or full outer equi-join."""
    return a.join(b, on, how)


def existence_join(a: DataFrame, b: DataFrame, on: str | Sequence[str],
                   keep: bool = True) -> DataFrame:
    """Rows of ``a`` with (semi) or without (anti) a match in ``b``."""
    return a.join(b, on, "left_semi" if keep else "left_anti")


def with_known_size(df: DataFrame) -> DataFrame:
    """``df`` persisted and counted, so that Spark knows its bytes.

    For sources whose size Spark cannot estimate (JDBC tables, for example): a
    join then broadcasts ``df`` if it is under the broadcast threshold.
    """
    df = df.persist()
    df.count()
    return df


def null_safe_condition(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def collect_sorted(value: Column | str, nulls_kept: bool = True) -> Column:
    """Aggregate: every value of the group in ascending order, repeats kept.

    With ``nulls_kept`` nulls stay as null elements at the front.
    """
    v = _cols(value)[0]
    if not nulls_kept:
        return F.sort_array(F.collect_list(v))
    return F.transform(F.sort_array(F.collect_list(F.struct(v.alias("v")))), lambda s: s["v"])


def list_per_key(df: DataFrame, keys: Sequence[str], value: str, out: str,
                 nulls_kept: bool = True) -> DataFrame:
    """One row per key with the sorted list of all its values, repeats kept.

    Rows are first counted per ``(key, value)`` so the shuffle and the grouping
    memory scale with the number of distinct values, not with the rows; the
    list is expanded from those counts only in the final projection. Without
    ``nulls_kept`` null values are left out (their key still gets a row).
    """
    if not nulls_kept:
        df = df.withColumn("__n", F.when(F.col(value).isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        counted = df.groupBy(*keys, value).agg(F.sum("__n").alias("__n"))
    else:
        counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                                 F.col("__n").alias("n"))))
    return (counted.groupBy(*keys).agg(pairs.alias("__pairs"))
            .select(*keys, F.flatten(F.transform(
                F.col("__pairs"), lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
                .alias(out)))


def rows_per_key(df: DataFrame, keys: Sequence[str], fields: Sequence[str], out: str) -> DataFrame:
    """One row per key with the sorted list of whole row structs, repeats kept.

    Like :func:`list_per_key`, identical rows are counted before grouping.
    """
    row = F.struct(*[F.col(f) for f in fields])
    counted = df.groupBy(*keys, *fields).agg(F.count(F.lit(1)).alias("__n"))
    pairs = F.sort_array(F.collect_list(F.struct(row.alias("v"), F.col("__n").alias("n"))))
    return (counted.groupBy(*keys).agg(pairs.alias("__pairs"))
            .select(*keys, F.flatten(F.transform(
                F.col("__pairs"), lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
                .alias(out)))


def group_values(df: DataFrame, key: str | Sequence[str], value: str, out: str = "values",
                 ) -> DataFrame:
    """``groupByKey``: every value per key, sorted, duplicates and nulls kept."""
    keys = [key] if isinstance(key, str) else list(key)
    return list_per_key(df.select(*keys, value), keys, value, out, nulls_kept=True)


def group_rows(df: DataFrame, key_expr: Column, key: str = "key", out: str = "rows") -> DataFrame:
    """Whole rows grouped by a computed key, as sorted lists of row structs."""
    fields = list(df.columns)
    return rows_per_key(df.withColumn(key, key_expr), [key], fields, out)


def cogroup(a: DataFrame, b: DataFrame, key: str, a_value: str, b_value: str,
            a_out: str, b_out: str, a_nulls: bool = True, b_nulls: bool = True) -> DataFrame:
    """Every key of either side with both sorted value lists; a missing side is ``[]``.

    Keys match null-safely, so a null key is one key of its own.
    """
    la = list_per_key(a.select(key, a_value), [key], a_value, a_out, a_nulls)
    lb = list_per_key(b.select(key, b_value), [key], b_value, b_out, b_nulls)
    joined = la.alias("l").join(lb.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")),
                                "full")
    a_type = la.schema[a_out].dataType.simpleString()
    b_type = lb.schema[b_out].dataType.simpleString()
    return joined.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
        F.coalesce(F.col(f"l.{a_out}"), F.array().cast(a_type)).alias(a_out),
        F.coalesce(F.col(f"r.{b_out}"), F.array().cast(b_type)).alias(b_out))


# ---------------------------------------------------------------- aggregation

def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, out: str | None = None,
               ) -> DataFrame:
    """Sum of ``value`` per simple or composite key (partial sums before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(value).alias(out or value))


def count_rows(df: DataFrame, out: str = "count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def salted_count(df: DataFrame, keys: Sequence[str], salts: int = 9,
                 row_key: Sequence[str] | None = None, out: str = "count") -> DataFrame:
    """Rows per key counted through ``salts`` buckets, then summed per key.

    The bucket comes from the row's own values (``row_key``, by default all
    columns), so a hot key is spread over up to ``salts`` groups in the first
    step. The result equals a plain count for every key and every partitioning.
    """
    row_key = list(row_key or df.columns)
    salted = df.withColumn("__salt", salt(salts, *row_key))
    partial = salted.groupBy(*keys, "__salt").agg(F.count(F.lit(1)).alias("__n"))
    return partial.groupBy(*keys).agg(F.sum("__n").alias(out))


def fold_concat(df: DataFrame, bucket: str, value: str, seed: str = "0", sep: str = ",",
                ) -> DataFrame:
    """Two-level fold: per bucket the seed then its sorted values, then the seed then
    the bucket parts in bucket order, all joined by ``sep``. One output row.

    The result depends only on the values, never on the partitioning.
    """
    parts = (df.groupBy(bucket)
             .agg(F.sort_array(F.collect_list(F.col(value))).alias("__vals"))
             .select(F.col(bucket), F.array_join(
                 F.concat(F.array(F.lit(seed)), F.transform("__vals", lambda v: v.cast("string"))),
                 sep).alias("__part")))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(bucket), F.col("__part"))))
    return parts.agg(F.array_join(F.concat(F.array(F.lit(seed)),
                                           F.transform(ordered, lambda s: s["__part"])),
                                  sep).alias("value"))


# ---------------------------------------------------------------- ranking and sorting

def top_n_per_group(df: DataFrame, by: str | Sequence[str], order: OrderSpec, n: int = 3,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank``.

    ``order`` should end with unique columns so ties are broken the same way on
    every run. Spark limits each group before the shuffle (window group limit).
    """
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_k(df: DataFrame, order: OrderSpec, k: int = 10, rank: str | None = "rank") -> DataFrame:
    """Global top ``k`` by ``order``; each task keeps its own top k before merging."""
    out = df.orderBy(*_cols(order)).limit(k)
    if rank:
        out = out.withColumn(rank, F.row_number().over(Window.orderBy(*_cols(order))))
    return out


def sort_by(df: DataFrame, col: str, ascending: bool = True) -> DataFrame:
    """Global sort by one column."""
    return df.orderBy(F.col(col).asc() if ascending else F.col(col).desc())


def sort_multi(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Global sort by several keys with per-key directions."""
    return df.orderBy(*_cols(keys))


def take(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def with_global_position(df: DataFrame, order: OrderSpec, name: str = "row_pos") -> DataFrame:
    """Add the 1-based position of each row in a global order, without one big task.

    The rows are range-partitioned and sorted; each row's partition index and
    place inside its partition come from ``monotonically_increasing_id``. The
    numbered rows are checkpointed to the shared checkpoint folder, so the
    per-partition counts (a tiny table, broadcast to give each partition's
    starting offset) and the rows themselves come from one evaluation even if
    executors are lost and tasks re-run.
    """
    checkpoint_root(df.sparkSession)
    ids = (df.orderBy(*_cols(order)).withColumn("__mid", F.monotonically_increasing_id())
           .checkpoint(eager=True))
    ids = ids.withColumn("__part", F.shiftright("__mid", 33)) \
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ids.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__start"))
    return (ids.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__start") + F.col("__local") + 1)
            .drop("__mid", "__part", "__local", "__start"))


def with_running_totals(df: DataFrame, by: str, order: OrderSpec, value: str) -> DataFrame:
    """Add ``place`` (1-based), ``before`` (sum of ``value`` over the rows ahead) and ``total``
    within each group of ``by``, in a total order, without a task for each group.

    Rows are dealt in ranges of the order, so a group that holds a third of all
    rows lies in many parts. What each part holds of each group is added up in a
    small table, which tells where the part begins.
    """
    tables = InterimTables(df.sparkSession, "running-totals")
    parts = tables.save("parts", df.orderBy(by, *_cols(order)).withColumn(
        "__part", F.spark_partition_id()))
    ahead = Window.partitionBy(by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    wide = F.sum(value).cast("decimal(38,0)")
    starts = parts.groupBy(by, "__part").agg(F.count("*").alias("__rows"), wide.alias("__sum")).select(
        F.col(by).alias("__by"), F.col("__part").alias("__at"),
        F.coalesce(F.sum("__rows").over(ahead), F.lit(0)).alias("__rows_ahead"),
        F.coalesce(F.sum("__sum").over(ahead), F.lit(0)).alias("__sum_ahead"),
        F.sum("__sum").over(Window.partitionBy(by)).alias("total"))
    inside = Window.partitionBy("__part", by).orderBy(*_cols(order))
    here = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parts.withColumn("place", F.row_number().over(inside)).withColumn("before", here)
    return placed.join(starts, F.col(by).eqNullSafe(F.col("__by"))
                       & (F.col("__part") == F.col("__at"))).withColumns({
        "place": F.col("place") + F.col("__rows_ahead"),
        "before": F.col("before") + F.col("__sum_ahead")}).drop(
            "__part", "__by", "__at", "__rows_ahead", "__sum_ahead")


# ---------------------------------------------------------------- set operations

def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` (nulls equal); duplicates of the rest kept."""
    distinct_b = b.distinct()
    return a.join(distinct_b, null_safe_condition(a, distinct_b, a.columns), "left_anti")


def distinct_rows(*dfs: DataFrame) -> DataFrame:
    """Distinct rows of one table, or of the union of several."""
    return union_all(*dfs).distinct()

"""File sinks.

Every writer is one Spark job with the stock output committer: task output is
staged and only moved into place when the job commits, so a failed or retried
task leaves no partial files behind. Writers refuse an existing output path
unless the caller passes another ``mode``; only the run- and batch-keyed
writers replace folders, and only the partitions they write themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] | str = (),
                      fmt: str = "json", mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` in format ``fmt`` under ``path``, one folder per value of ``by``."""
    cols = [by] if isinstance(by, str) else list(by)
    w = df.write.mode(mode).format(fmt).options(**options)
    if cols:
        w = w.partitionBy(*cols)
    w.save(path)


def split_by_key(df: DataFrame, path: str, key: str, value: str = "line",
                 files_per_key: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``value`` as text lines into ``<path>/<key>=<k>/``, all keys in one job.

    No shuffle by default: each task writes one file per key it holds, so a
    hot key never lands in a single task. ``files_per_key`` instead shuffles to
    at most that many files per key, spreading each key by a hash of its lines.
    """
    out = df.select(key, value)
    if files_per_key:
        spread = F.pmod(F.xxhash64(value), F.lit(files_per_key))
        out = out.repartition(key, spread)
    out.write.mode(mode).partitionBy(key).text(path)


def read_split(spark: SparkSession, path: str, key: str, value: str = "line") -> DataFrame:
    """Read back what :func:`split_by_key` wrote, the key taken from the folder name."""
    return (spark.read.schema(f"`{value}` string, `{key}` string").option("lineSep", "\n")
            .option("basePath", path).text(f"{path}/{key}=*"))


CSV_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "",
}


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str = "gzip",
                    files: int | None = None, mode: str = "errorifexists") -> None:
    """Headerless delimited text with standard quoting, in ``files`` output files.

    Fields holding the separator, a quote or a line break are quoted, inner
    quotes are doubled and nulls are empty. Values are written unchanged,
    leading and trailing spaces included.
    """
    out = df.repartition(files) if files else df
    (out.write.mode(mode).options(**CSV_OPTIONS).option("sep", sep)
     .option("compression", compression).csv(path))


# Reading marks a bare empty field with this value, so only it becomes null and a
# quoted empty field stays the empty string.
_NULL_MARK = "\u0000"


def read_delimited_files(spark: SparkSession, path: str, schema: StructType | str,
                         sep: str = ",", multiline: bool = True) -> DataFrame:
    """Read files written by :func:`write_delimited` with a declared schema.

    A bare empty field reads as null and a quoted empty field as ``""``.
    ``multiline`` lets quoted fields hold line breaks; it reads each file in
    one task, which compressed files need anyway.
    """
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", _NULL_MARK)
            .option("emptyValue", "").option("multiLine", str(multiline).lower())
            .option("sep", sep).option("mode", "FAILFAST").schema(schema).csv(path))


def write_run(df: DataFrame, path: str, by: Sequence[str] | str, run: str,
              fmt: str = "parquet", run_col: str = "run") -> None:
    """Idempotent append of one run's output, partitioned by ``by`` and the run name.

    Only the ``(by..., run)`` partitions that this write touches are replaced:
    a re-run overwrites its own earlier output there, other runs' folders and
    this run's untouched partitions stay, and parallel runs never write the
    same folder. Partitions are replaced one after the other once all rows are
    written, so a reader may briefly see some of them old and others new.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (df.withColumn(run_col, F.lit(run)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols, run_col).format(fmt).save(path))


def write_text_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists",
                     compression: str | None = None) -> None:
    """Write one string column as text lines."""
    w = df.select(col).write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def preview(df: DataFrame, n: int = 20, schema: bool = True) -> None:
    """Print the schema and the first ``n`` rows."""
    if schema:
        df.printSchema()
    df.show(n, truncate=False)

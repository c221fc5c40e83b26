"""Staff records from raw tab-separated lines.

A raw line is ``empno, name, job, mgr, hiredate, sal, comm, deptno`` separated
by tabs, with an unpadded ``yyyy-M-d`` hire date. Two readers with different
bad-record policies exist because downstream jobs depend on both:

* lenient: every line becomes a row; a bad or missing number becomes zero and a
  missing text field the empty string.
* strict: eleven typed columns with the hire date split into integers; any bad
  field replaces the whole row by a sentinel row with ``emp_no = -1``.

Both are single ``select`` projections over a text scan, so they run inside
one code-generated stage and scale with the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions import (
    date_parts, field, field_or_empty, number_or_default, once_if, parse_double, parse_int,
    split_fields, text_before)
from tallyflow.sources.files import read_lines

LENIENT_SCHEMA = T.StructType([
    T.StructField("empno", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("position", T.StringType()), T.StructField("leader", T.StringType()),
    T.StructField("birth", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("sal", T.DoubleType()), T.StructField("sal2", T.DoubleType()),
    T.StructField("deptno", T.IntegerType()),
])

STRICT_SCHEMA = T.StructType([
    T.StructField("emp_no", T.IntegerType(), False), T.StructField("year", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False), T.StructField("day", T.IntegerType(), False),
    T.StructField("ename", T.StringType()), T.StructField("job", T.StringType()),
    T.StructField("mgr", T.IntegerType()), T.StructField("hire_date", T.StringType()),
    T.StructField("sal", T.FloatType()), T.StructField("comm", T.FloatType()),
    T.StructField("dept_no", T.IntegerType()),
])

# The row the strict reader gives for any line it cannot parse, in column order.
SENTINEL = (-1, 0, 0, 0, "", "", 0, "", 0.0, 0.0, 0)

# Order in which the strict reader's checks are reported for a rejected line.
REJECT_REASONS = ("fields", "empno", "hiredate", "mgr", "sal", "comm", "deptno")


def parse_staff_lenient(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lenient staff records, one per input line (header and empty lines included)."""
    split = lines.select(split_fields(F.col(line_col), "\t").alias("__f"))
    f = F.col("__f")
    birth = field_or_empty(f, 5)
    return split.select(
        number_or_default(field_or_empty(f, 1), "int", 0).alias("empno"),
        field_or_empty(f, 2).alias("name"),
        field_or_empty(f, 3).alias("position"),
        field_or_empty(f, 4).alias("leader"),
        birth.alias("birth"),
        text_before(birth, "-").alias("year"),
        number_or_default(field_or_empty(f, 6), "double", 0.0).alias("sal"),
        number_or_default(field_or_empty(f, 7), "double", 0.0).alias("sal2"),
        number_or_default(field_or_empty(f, 8), "int", 0).alias("deptno"),
    )


def _strict_fields(lines: DataFrame, line_col: str) -> DataFrame:
    return lines.select(F.col(line_col).alias("line"),
                        split_fields(F.col(line_col), "\t", limit=8).alias("__f"))


def _strict_validity(f: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """Parsed strict values and one validity flag per check, keyed by reason."""
    empno = parse_int(field(f, 1), trim=False)
    mgr = parse_int(field(f, 4), trim=False)
    dept = parse_int(field(f, 8), trim=False)
    hire = field(f, 5)
    y, m, d = date_parts(hire, "-")
    sal = parse_double(field(f, 6))
    comm = parse_double(field(f, 7))
    values = {"emp_no": empno, "year": y, "month": m, "day": d, "ename": field(f, 2),
              "job": field(f, 3), "mgr": mgr, "hire_date": hire, "sal": sal, "comm": comm,
              "dept_no": dept}
    ok = {"fields": F.size(f) >= 8, "empno": empno.isNotNull(),
          "hiredate": y.isNotNull() & m.isNotNull() & d.isNotNull(),
          "mgr": mgr.isNotNull(), "sal": sal.isNotNull(), "comm": comm.isNotNull(),
          "deptno": dept.isNotNull()}
    return values, ok


def parse_staff_strict(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strict staff records; an unparseable line gives the sentinel row."""
    values, ok = _strict_validity(F.col("__f"))
    valid = F.lit(True)
    for reason in REJECT_REASONS:
        valid = valid & F.coalesce(ok[reason], F.lit(False))
    cols = []
    for fld, default in zip(STRICT_SCHEMA.fields, SENTINEL):
        cols.append(F.when(valid, values[fld.name]).otherwise(F.lit(default))
                    .cast(fld.dataType).alias(fld.name))
    return _strict_fields(lines, line_col).select(*cols)


def staff_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines the strict reader rejects, with the first failing check as ``reason``."""
    _, ok = _strict_validity(F.col("__f"))
    reason = None
    for name in reversed(REJECT_REASONS):
        failed = ~F.coalesce(ok[name], F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None \
            else F.when(failed, F.lit(name)).otherwise(reason)
    return _strict_fields(lines, line_col).select("line", once_if(reason).alias("reason"))


def read_staff_lenient(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read staff text files into lenient records."""
    return parse_staff_lenient(read_lines(spark, paths))


def read_staff_strict(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read staff text files into strict records."""
    return parse_staff_strict(read_lines(spark, paths))

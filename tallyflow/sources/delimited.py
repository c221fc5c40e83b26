"""Delimited text with a declared schema and an explicit bad-record policy.

Every field is split by the JVM rules and converted to its declared type. What
happens to a field that is missing or does not convert is the ``on_error``
policy, because the policies give different results:

* ``default``: the field becomes 0 (numbers) or ``""`` (text); the row stays;
* ``null``: the field becomes null; the row stays;
* ``sentinel``: any bad field turns the whole row into the sentinel row: -1 in
  the first numeric column, 0 in other numbers, ``""`` in text;
* ``drop``: rows with any bad field are removed;
* ``fail``: the job fails on the first bad field.

Text fields are never bad, only missing ones are (``default`` and ``sentinel``
give ``""``, ``null`` gives null). Numbers are trimmed unless ``trim`` is off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.text import field, once_if, parse_double, parse_int, parse_long, \
    split_fields
from tallyflow.sources.files import read_lines

POLICIES = ("default", "null", "sentinel", "drop", "fail")


def _convert(text: Column, dtype: T.DataType, trim: bool) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return parse_int(text, trim).cast(dtype)
    if isinstance(dtype, T.LongType):
        return parse_long(text, trim)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return parse_double(text, trim).cast(dtype)
    raise TypeError(f"unsupported field type {dtype.simpleString()}")


def _zero(dtype: T.DataType) -> Column:
    return F.lit("" if isinstance(dtype, T.StringType) else 0).cast(dtype)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = "\t",
                    on_error: str = "default", line_col: str = "line",
                    trim: bool = True) -> DataFrame:
    """Typed rows from delimited lines, field ``i`` of the line going to column ``i``."""
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}")
    split = lines.select(split_fields(F.col(line_col), sep).alias("__f"))
    f = F.col("__f")
    values, bad = [], []
    for i, fld in enumerate(schema.fields, start=1):
        text = field(f, i)
        value = _convert(text, fld.dataType, trim)
        values.append(value)
        bad.append(value.isNull())
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | b
    cols = []
    if on_error in ("default", "null"):
        for fld, value in zip(schema.fields, values):
            cols.append(value if on_error == "null" else F.coalesce(value, _zero(fld.dataType)))
        return split.select(*[c.alias(fld.name) for c, fld in zip(cols, schema.fields)])
    if on_error == "fail":
        for fld, value, b in zip(schema.fields, values, bad):
            msg = F.concat(F.lit(f"bad or missing field {fld.name} in line: "),
                           F.array_join(f, sep))
            cols.append(F.when(b, F.raise_error(msg)).otherwise(value).cast(fld.dataType))
        return split.select(*[c.alias(fld.name) for c, fld in zip(cols, schema.fields)])
    if on_error == "drop":
        row = F.struct(*[v.alias(fld.name) for v, fld in zip(values, schema.fields)])
        return split.select(once_if(row, lambda _: ~any_bad).alias("r")).select("r.*")
    first_number = next((i for i, fld in enumerate(schema.fields)
                         if not isinstance(fld.dataType, T.StringType)), None)
    for i, (fld, value) in enumerate(zip(schema.fields, values)):
        default = F.lit(-1).cast(fld.dataType) if i == first_number else _zero(fld.dataType)
        cols.append(F.when(any_bad, default).otherwise(value))
    return split.select(*[c.alias(fld.name) for c, fld in zip(cols, schema.fields)])


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   sep: str = "\t", on_error: str = "default") -> DataFrame:
    """Read delimited text files with a declared schema under a bad-record policy."""
    return parse_delimited(read_lines(spark, paths), schema, sep, on_error)


def from_rows(spark: SparkSession, rows: Sequence | int, schema: T.StructType | str | None = None,
              ) -> DataFrame:
    """A distributed table from literal rows, or the integers ``0 .. rows-1`` as ``id``."""
    if isinstance(rows, int):
        return spark.range(rows)
    return spark.createDataFrame(list(rows), schema)

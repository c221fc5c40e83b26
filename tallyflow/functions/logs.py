"""Column expressions for service-log records and message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.text import once_if

# Top-level keys of a service-log record, in the order the producers write them.
LOG_FIELDS = ("hostname", "servicename", "time", "logtype", "loginfo")
# Log levels the alert jobs look at.
ALERT_LEVELS = ("WARN", "ERROR")

# Key of the object put after a record's text, to see that all of the text was read.
_END = "__end"

LOG_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: UTF-8 read as one character a byte: a run of ASCII, a whole longer sequence, or a stray byte.
UTF8_PIECES = (r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]"
               r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
               r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
               r"|\xF4[\x80-\x8F][\x80-\xBF]{2}|[\x80-\xFF]")


def decode_payload(col: Column | str) -> Column:
    """Binary to UTF-8 text; each invalid byte becomes one U+FFFD, null stays null."""
    text = _col(col).cast("string")
    pieces = F.regexp_extract_all(F.decode(_col(col).cast("binary"), "ISO-8859-1"),
                                  F.lit(UTF8_PIECES), F.lit(0))
    mark = "\ufffd".encode().decode("latin-1")
    mended = F.array_join(F.transform(
        pieces, lambda p: F.when(p.rlike(r"^[\x80-\xFF]\z"), mark).otherwise(p)), "")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(mended, "ISO-8859-1").cast("string"))


def parse_log_record(col: Column | str) -> Column:
    """Parse JSON text into a struct of the five log fields.

    The struct is null unless the text is one JSON object and nothing else:
    null, empty, ``null``, truncated, array and scalar texts all give null, as
    does text after the object, while ``{}`` gives a struct whose fields are
    all null. Non-string values are kept as their JSON text.
    """
    parsed = _json_values(_col(col))
    record = F.get(parsed, F.lit(0))
    return F.when(_is_one_object(parsed), F.struct(*[record[f].alias(f) for f in LOG_FIELDS]))


def _json_values(text: Column) -> Column:
    """The text's JSON objects, and one more that shows that the parser came to the end.

    The parser stops where an array closes. Without the mark, text that closes
    the array itself would hide whatever follows.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]'))
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField(_END, T.StringType())])
    return F.from_json(marked, T.ArrayType(schema), {"allowSingleQuotes": "false"})


def _is_one_object(values: Column) -> Column:
    return F.coalesce((F.size(values) == 2) & F.get(values, F.lit(0)).isNotNull()
                      & F.get(values, F.lit(1))[_END].isNotNull(), F.lit(False))


def with_log_fields(df: DataFrame, json_col: str, time_name: str = "time") -> DataFrame:
    """Keep rows whose ``json_col`` is a JSON object and add the five log fields.

    ``time_name`` renames the record's ``time`` field. The text is parsed once
    per row: the object test is a generator condition, not a filter that the
    optimizer would push below the parse.
    """
    rec = "__record"
    objects = df.select(*df.columns, _json_values(F.col(json_col)).alias(rec)).select(
        *df.columns, once_if(F.col(rec), _is_one_object).alias(rec))
    fields = [F.get(rec, F.lit(0))[name].alias(time_name if name == "time" else name)
              for name in LOG_FIELDS]
    return objects.select(*df.columns, *fields)


def json_fields(col: Column | str, *names: str) -> Column:
    """Generator of top-level JSON keys as string columns (``json_tuple``), one per name.

    Use in a ``select``: ``df.select(json_fields("logjson", "a", "b").alias("a", "b"))``.
    Every field is null when the text is not a JSON object.
    """
    return F.json_tuple(_col(col), *names)


def filter_levels(df: DataFrame, col: str = "logtype", levels=ALERT_LEVELS,
                  raw: bool = False) -> DataFrame:
    """Rows whose level is one of ``levels``; with ``raw`` the column is raw text and any
    level name occurring in it is enough."""
    c = F.col(col)
    if not raw:
        return df.where(c.isin(*levels))
    cond = F.lit(False)
    for level in levels:
        cond = cond | c.contains(level)
    return df.where(cond)


def contains_any(col: Column | str, keywords: Column) -> Column:
    """True when any element of the array ``keywords`` is a literal substring.

    A null text or null keyword matches nothing; an empty keyword matches any
    non-null text. Never null.
    """
    c = _col(col)
    return F.coalesce(F.exists(keywords, lambda k: k.isNotNull() & c.contains(k)),
                      F.lit(False)) & c.isNotNull()


def series_key(*cols: Column | str, sep: str = "_") -> Column:
    """Join fields with ``sep``, printing a null field as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit("null")) for c in cols])


def escape_metric_tag(col: Column | str) -> Column:
    """Backslash-escape spaces, commas and equals signs for a metric tag value."""
    return F.regexp_replace(_col(col), r"([ ,=])", r"\\$1")


def event_time(col: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text with optional ``,SSS`` and a ``T`` or space, as UTC.

    Null when the text is not such a valid time (no calendar rollover). The
    fields are taken from their fixed positions and assembled in UTC, so the
    result never depends on the session's time zone or its daylight-saving gaps.
    """
    c = _col(col)
    shape = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d(,\d{3})?\z"
    part = [F.substring(c, pos, n).cast("int") for pos, n in ((1, 4), (6, 2), (9, 2),
                                                                (12, 2), (15, 2))]
    seconds = F.translate(F.substring(c, 18, 6), ",", ".").cast("decimal(5,3)")
    return F.when(c.rlike(shape), F.try_make_timestamp(*part, seconds, F.lit("UTC")))

"""Column expressions for splitting and parsing raw text fields.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never moves rows through Python.

Splitting follows the JVM ``String.split`` rules that the raw files were
written against: without a limit, trailing empty pieces are dropped, leading
and inner empty pieces are kept, an empty line gives one empty piece and a line
made only of separators gives none. With a positive limit, at most ``limit``
pieces are returned, the last one keeps the rest of the line, and trailing
empty pieces stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JVM's String.trim removes: every code point up to U+0020.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))
_REGEX_SPECIALS = set("\\^$.|?*+()[]{}")

# Integer text: optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_literal(sep: str) -> str:
    """Escape ``sep`` so a Java regular expression matches it literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in sep)


def split_fields(col: Column | str, sep: str = "\t", limit: int = 0) -> Column:
    """Split a string into an array of fields by the JVM ``split`` rules.

    ``sep`` is a literal separator, not a pattern. A null input gives null.
    """
    c = _col(col)
    pattern = regex_literal(sep)
    if limit > 0:
        return F.split(c, pattern, limit)
    # Only a line ending in the separator has trailing empty pieces; every
    # other line (an empty one included) splits as it is.
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    trailing = (F.when(stripped == "", F.array().cast("array<string>"))
                .otherwise(F.split(stripped, pattern, -1)))
    return F.when(c.endswith(sep), trailing).otherwise(F.split(c, pattern, -1))


def once_if(value: Column, keep: Callable[[Column], Column] | None = None) -> Column:
    """Generator: ``value`` once when ``keep(value)`` holds (default: not null), else no row.

    Used in a ``select`` in place of a ``where`` after an expensive parse: the
    optimizer cannot push a condition below a generator, so the parse is not
    repeated inside a pushed-down filter.
    """
    return F.explode(F.filter(F.array(value), keep or (lambda x: x.isNotNull())))


def field(fields: Column | str, position: int) -> Column:
    """The field at 1-based ``position``, or null when the array is shorter."""
    return F.get(_col(fields), position - 1)


def field_or_empty(fields: Column | str, position: int) -> Column:
    """The field at 1-based ``position``, or ``""`` when the array is shorter."""
    return F.coalesce(field(fields, position), F.lit(""))


def jvm_trim(col: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020, as ``String.trim`` does."""
    return F.btrim(_col(col), F.lit(_EDGE_CHARS))


def parse_long(col: Column | str, trim: bool = True) -> Column:
    """Read integer text as a 64-bit integer; null when it is not one or overflows."""
    c = jvm_trim(col) if trim else _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(col: Column | str, trim: bool = True) -> Column:
    """Read integer text as a 32-bit integer; null when it is not one or overflows."""
    c = jvm_trim(col) if trim else _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_double(col: Column | str, trim: bool = True) -> Column:
    """Read decimal text (sign, digits, fraction, exponent) as a double; else null."""
    c = jvm_trim(col) if trim else _col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


_PARSERS = {"bigint": parse_long, "long": parse_long, "int": parse_int,
            "integer": parse_int, "double": parse_double}


def number_or_default(col: Column | str, dtype: str = "bigint", default=0) -> Column:
    """Trimmed number of type ``dtype``, or ``default`` when the text is not one."""
    parsed = _PARSERS[dtype](col)
    return F.coalesce(parsed, F.lit(default).cast(parsed_type(dtype)))


def parsed_type(dtype: str) -> str:
    return {"long": "bigint", "integer": "int"}.get(dtype, dtype)


def text_before(col: Column | str, sep: str) -> Column:
    """Text up to the first ``sep``, or the whole text when ``sep`` is absent."""
    return F.substring_index(_col(col), sep, 1)


def date_parts(col: Column | str, sep: str = "-") -> tuple[Column, Column, Column]:
    """Year, month and day as strict integers from ``y-m-d`` text, with no calendar check.

    Each part is null unless it is plain integer text without spaces.
    """
    parts = F.split(_col(col), regex_literal(sep), -1)
    return tuple(parse_int(F.get(parts, i), trim=False) for i in range(3))


def prefix(col: Column | str, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(col), 1, n)


def strip_brackets(col: Column | str) -> Column:
    """Text inside surrounding square brackets, unchanged when not bracketed."""
    c = _col(col)
    return F.when(c.startswith("[") & c.endswith("]") & (F.length(c) >= 2),
                  c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def lower_text(col: Column) -> Column:
    """Lower case by Unicode's rules, whatever the locale of the JVM."""
    return F.collate(F.lower(F.collate(col, "UNICODE")), "UTF8_BINARY")

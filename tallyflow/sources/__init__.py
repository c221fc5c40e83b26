"""Readers: text lines, whole files, JSON, catalog and Parquet tables, JDBC, staff records."""

from tallyflow.sources.delimited import POLICIES, from_rows, parse_delimited, read_delimited
from tallyflow.sources.staff import (
    LENIENT_SCHEMA, SENTINEL, STRICT_SCHEMA, parse_staff_lenient, parse_staff_strict,
    read_staff_lenient, read_staff_strict, staff_rejects)

__all__ = [
    "LENIENT_SCHEMA", "POLICIES", "SENTINEL", "from_rows", "parse_delimited", "read_delimited", "STRICT_SCHEMA", "parse_staff_lenient",
    "parse_staff_strict",
    "read_staff_lenient", "read_staff_strict", "staff_rejects",
]

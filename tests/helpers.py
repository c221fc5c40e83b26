"""Shared helpers of the tests: the data folder and multiset comparison with DuckDB."""

import math
import os
from collections import Counter

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("access_lines", "staff_lines", "tender_bids", "tender_awards", "user_click",
          "city_info", "product_info", "log_messages", "role_log_archive", "alert_rules",
          "offset_storage", "text_lines", "nation", "region", "edge_requests",
          "company_watchlist")


def data_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_rows, reference_rows):
    a, b = bag(spark_rows), bag(reference_rows)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"spark-only {sum(only_a.values())}: {list(only_a.items())[:5]}\n"
        f"reference-only {sum(only_b.values())}: {list(only_b.items())[:5]}")

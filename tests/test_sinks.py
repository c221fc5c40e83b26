"""Sinks: round trips, idempotent re-runs and relational commits, on rows built here."""

import tempfile
import uuid

import pytest

from tallyflow.sinks import (
     preview, read_delimited_files, read_split, split_by_key,
    write_delimited, write_run)
from tallyflow.sources import LENIENT_SCHEMA, parse_staff_lenient, parse_staff_strict, staff_rejects

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def new_dir():
    return tempfile.mkdtemp(prefix="tallyflow-test-")


def test_lenient_and_strict_readers(spark):
    # Staff lines made up for the test: a good row, a blank commission, a header, a short line.
    lines = spark.createDataFrame([
        ("7499\tALLEN\tSALESMAN\t7698\t1981-2-20\t1600\t300\t30",),
        ("7500\tWARD\tSALESMAN\t7698\t1981-2-22\t1250\t\t30",),
        ("empno\tename\tjob\tmgr\thiredate\tsal\tcomm\tdeptno",),
        ("",), ("7\tX\tY",)], "line string")
    strict = [tuple(r) for r in parse_staff_strict(lines).collect()]
    assert strict[0] == (7499, 1981, 2, 20, "ALLEN", "SALESMAN", 7698, "1981-2-20", 1600.0,
                         300.0, 30)
    sentinel = (-1, 0, 0, 0, "", "", 0, "", 0.0, 0.0, 0)
    assert strict[1:] == [sentinel] * 4
    lenient = [tuple(r) for r in parse_staff_lenient(lines).collect()]
    assert lenient[1] == (7500, "WARD", "SALESMAN", "7698", "1981-2-22", "1981", 1250.0, 0.0, 30)
    assert lenient[3] == (0, "", "", "", "", "", 0.0, 0.0, 0)
    reasons = [r["reason"] for r in staff_rejects(lines).collect()]
    assert reasons == ["comm", "empno", "fields", "fields"]


def test_delimited_round_trip_with_quoting(spark):
    rows = [(1, 'a "quoted", name', "x\ny", "", "2019-1-1", "2019", 1.5, 0.1, 10),
            (2, " padded ", "", "lead", "", "", -0.0, 1e-7, 0)]
    df = spark.createDataFrame(rows, LENIENT_SCHEMA)
    path = new_dir() + "/csv"
    write_delimited(df, path, files=2)
    files = [f for f in spark.sparkContext._jvm.java.io.File(path).list() if f.endswith(".gz")]
    assert len(files) == 2
    back = read_delimited_files(spark, path, LENIENT_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_split_by_key_one_job_all_years(spark):
    df = spark.createDataFrame([("1981", "a"), ("1981", "b"), ("1990", "c")], "year string, line string")
    path = new_dir() + "/years"
    split_by_key(df, path, "year")
    got = sorted(tuple(r) for r in read_split(spark, path, "year").select("year", "line").collect())
    assert got == [("1981", "a"), ("1981", "b"), ("1990", "c")]


def test_run_export_replaces_only_its_own_partitions(spark):
    path = new_dir() + "/runs"
    a1 = spark.createDataFrame([(1, "old-a"), (2, "old-a")], "year int, v string")
    write_run(a1, path, "year", "a")
    write_run(spark.createDataFrame([(1, "b")], "year int, v string"), path, "year", "b")
    a2 = spark.createDataFrame([(1, "new-a")], "year int, v string")
    write_run(a2, path, "year", "a")
    write_run(a2, path, "year", "a")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("year", "run", "v").collect())
    assert got == [(1, "a", "new-a"), (1, "b", "b"), (2, "a", "old-a")]


def test_plans_stay_native(spark):
    lines = spark.createDataFrame([("a\t1\t[2026-03-01 00:00:00]\tr",)], "line string")
    from tallyflow.plans.traffic import domain_daily_traffic, top_resources_per_domain
    for df in (domain_daily_traffic(lines), top_resources_per_domain(lines),
               parse_staff_strict(lines)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_bad_record_policies(spark):
    from pyspark.sql import types as T
    from tallyflow.sources import parse_delimited
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("amount", T.DoubleType())])
    # Delimited lines made up for the test: good, bad number, missing field.
    lines = spark.createDataFrame([("1,a,2.5",), ("2,b,12'",), ("3",)], "line string")

    def rows(policy):
        return [tuple(r) for r in parse_delimited(lines, schema, ",", policy).collect()]
    assert rows("default") == [(1, "a", 2.5), (2, "b", 0.0), (3, "", 0.0)]
    assert rows("null") == [(1, "a", 2.5), (2, "b", None), (3, None, None)]
    assert rows("sentinel") == [(1, "a", 2.5), (-1, "", 0.0), (-1, "", 0.0)]
    assert rows("drop") == [(1, "a", 2.5)]
    import pytest
    with pytest.raises(Exception, match="bad or missing field (amount|name)"):
        parse_delimited(lines, schema, ",", "fail").collect()
    from tallyflow.sources import from_rows
    assert from_rows(spark, 5).count() == 5
    assert from_rows(spark, [(1, "x")], "a int, b string").first()["b"] == "x"


def test_split_by_key_with_bounded_files(spark):
    df = spark.createDataFrame([("1981", f"l{i}") for i in range(200)] + [("1990", "x")],
                               "year string, line string")
    path = new_dir() + "/years"
    split_by_key(df, path, "year", files_per_key=3)
    files = [f for f in spark.sparkContext._jvm.java.io.File(path + "/year=1981").list()
             if f.startswith("part-")]
    assert 1 <= len(files) <= 3
    assert read_split(spark, path, "year").count() == 201


def test_flagship_from_catalog_and_database_matches_folder_run(spark):
    import os
    from helpers import DATA_ROOT
    from tallyflow.plans import clicks
    folder = os.path.join(DATA_ROOT, "sf0.01")
    url = f"jdbc:derby:memory:dims{uuid.uuid4().hex[:8]};create=true"
    for name in ("city_info", "product_info"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.format("jdbc").option("url", url) \
            .option("dbtable", name).option("driver", DERBY).save()
    table = new_dir() + "/clicks"
    spark.read.parquet(f"{folder}/user_click.parquet").write.partitionBy("create_day").parquet(table)
    report = clicks.top_products_from_sources(spark, table, url, driver=DERBY)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    got = report.collect()
    want = clicks.run_top_products_by_area(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_preview_prints_schema_and_first_rows(spark, capsys):
    preview(spark.createDataFrame([("a" * 30,), ("b",)], "word string"), 1)
    printed = capsys.readouterr().out
    assert "word: string" in printed and "a" * 30 in printed and "|b" not in printed


def test_split_lines_come_back_unchanged(spark):
    path = tempfile.mkdtemp() + "/split"
    rows = [("0081", "a\rb"), ("1981", "c\r")]
    split_by_key(spark.createDataFrame(rows, "y string, line string"), path, "y")
    assert sorted(map(tuple, read_split(spark, path, "y").select("y", "line").collect())) == rows

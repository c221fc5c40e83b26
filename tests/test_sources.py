"""Readers on files written here: nested folders, compression, whole files, SQL functions."""

import tempfile

from tallyflow.operators.extensions import register_salt_prefix, scalar_udf


def test_salt_prefix_functions_round_trip_in_sql(spark):
    register_salt_prefix(spark, 9)
    scalar_udf(spark, "shout", lambda s: s.str.upper(), "string")
    df = spark.createDataFrame([("lamp", 1), ("lamp", 2), ("desk", 3)], "name string, id int")
    df.createOrReplaceTempView("products_for_salt")
    rows = spark.sql("SELECT add_salt(name, id) AS salted, strip_salt(add_salt(name, id)) AS plain,"
                     " shout(name) AS loud FROM products_for_salt").collect()
    assert sorted(r["plain"] for r in rows) == ["desk", "lamp", "lamp"]
    assert all(0 <= int(r["salted"].split("_")[0]) < 9 for r in rows)
    assert sorted(r["loud"] for r in rows) == ["DESK", "LAMP", "LAMP"]

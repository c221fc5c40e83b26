"""Relational operators on the small worked examples, plus brute-force properties."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyflow.operators import relational as R
from tallyflow.operators.extensions import (
    average_udaf, count_with_mapper, mergeable_average, python_mapper, register_partial_mean)
from tallyflow.plans.tenders import clean_tender_pairs
from tallyflow.plans.words import word_count


def ints(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_word_count_example(spark):
    lines = spark.createDataFrame([("hello,world,welcome",), ("hello,welcome",), ("hello",)],
                                  "line string")
    got = {r["word"]: r["count"] for r in word_count(lines).collect()}
    assert got == {"hello": 3, "welcome": 2, "world": 1}


def test_set_operations_example(spark):
    a, b = ints(spark, [1, 2, 3, 4, 5]), ints(spark, [2, 3, 4])
    assert R.union_all(a, b).count() == 8
    assert sorted(r[0] for r in R.intersect(a, b).collect()) == [2, 3, 4]
    assert sorted(r[0] for r in R.subtract(a, b).collect()) == [1, 5]
    assert sorted(r[0] for r in R.distinct_rows(a, b).collect()) == [1, 2, 3, 4, 5]


def test_subtract_keeps_duplicates_and_matches_nulls(spark):
    a, b = ints(spark, [1, 1, 2, 2, None]), ints(spark, [2, None])
    assert sorted(r[0] for r in R.subtract(a, b).collect()) == [1, 1]


def test_group_rows_by_parity(spark):
    df = ints(spark, [1, 2, 3, 4, 5]).withColumn("parity", F.pmod("v", F.lit(2)))
    got = {r[0]: r[1] for r in R.list_per_key(df, ["parity"], "v", "vs").collect()}
    assert got == {0: [2, 4], 1: [1, 3, 5]}
    neg = ints(spark, [-3]).select(F.pmod("v", F.lit(2))).first()[0]
    assert neg == 1


def test_map_values_keeps_key(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    got = sorted(tuple(r) for r in R.map_values(df, "v", lambda c: c + 1).collect())
    assert got == [("a", 2), ("b", 3), ("c", 4)]


def test_sum_by_key_then_sort(spark):
    pairs = [("north", 5), ("south", 9), ("north", -2), ("east", 3), ("west", 9), ("east", 0)]
    df = spark.createDataFrame(pairs, "k string, v int")
    out = R.sort_multi(R.sum_by_key(df, "k", "v"), F.desc("v"), F.asc("k")).collect()
    assert [(r[0], r[1]) for r in out] == [("south", 9), ("west", 9), ("east", 3), ("north", 3)]


def test_sort_multi_example(spark):
    rows = [(7, 40, 0), (5, 90, 1), (7, 10, 2), (5, 20, 3)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = [tuple(r) for r in R.sort_multi(df, "a", "b").collect()]
    assert got == [(5, 20, 3), (5, 90, 1), (7, 10, 2), (7, 40, 0)]


def test_joins_and_cogroup_example(spark):
    a = spark.createDataFrame([(k, 1) for k in range(1, 6)], "k int, va int")
    b = spark.createDataFrame([(k, 1) for k in (2, 3, 4, 6)], "k int, vb int")
    assert sorted(r[0] for r in R.inner_join(a, b, "k").collect()) == [2, 3, 4]
    got = {r[0]: (r[1], r[2]) for r in R.cogroup(a, b, "k", "va", "vb", "l", "r").collect()}
    assert got == {1: ([1], []), 5: ([1], []), 2: ([1], [1]), 3: ([1], [1]), 4: ([1], [1]),
                   6: ([], [1])}


def test_cogroup_null_key_is_one_key(spark):
    a = spark.createDataFrame([(None, "x"), (None, "y")], "k int, va string")
    b = spark.createDataFrame([(None, 3)], "k int, vb int")
    got = R.cogroup(a, b, "k", "va", "vb", "l", "r").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(None, ["x", "y"], [3])]


def test_fold_concat_example(spark):
    df = spark.createDataFrame([(b, v) for b, vs in ((1, [3, 1, 2]), (2, [6, 4, 5])) for v in vs],
                               "bucket int, v int")
    for parts in (1, 3):
        assert R.fold_concat(df.repartition(parts), "bucket", "v", "0").first()[0] == \
            "0,0,1,2,3,0,4,5,6"


def test_means_example(spark):
    df = spark.createDataFrame([("a", 3000), ("a", 4500), ("a", 3500), ("a", 4000), ("b", None)],
                               "g string, s bigint")
    got = {r["g"]: r["avg"] for r in mergeable_average(df, "s", ["g"]).collect()}
    assert got == {"a": 3750.0, "b": None}
    average_udaf(spark, "mean_test")
    df.createOrReplaceTempView("salaries")
    got = dict(spark.sql("SELECT g, mean_test(s) FROM salaries GROUP BY g").collect())
    assert got == {"a": 3750.0, "b": None}
    register_partial_mean(spark, "merge_test")
    sql = ("SELECT g, merge_test(t, n) FROM (SELECT g, pmod(hash(s), 3) AS b, "
           "sum(CAST(s AS DOUBLE)) AS t, count(s) AS n FROM salaries GROUP BY g, b) GROUP BY g")
    assert dict(spark.sql(sql).collect()) == {"a": 3750.0, "b": None}


def test_salted_count_equals_plain_count(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}", rnd.randint(0, 3))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, x int")
    plain = Counter(k for k, _ in rows)
    for parts in (1, 7):
        got = {r[0]: r[1] for r in R.salted_count(df.repartition(parts), ["k"], 9).collect()}
        assert got == dict(plain)


def test_global_position_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), f"w{rnd.randint(0, 9)}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "n int, w string")
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    for parts in (1, 5):
        got = R.with_global_position(df.repartition(parts), [F.desc("n"), F.asc("w")], "pos")
        out = sorted((r["pos"], r["n"], r["w"]) for r in got.collect())
        assert [p for p, _, _ in out] == list(range(1, len(rows) + 1))
        assert [(n, w) for _, n, w in out] == want


def test_top_n_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("a", 5, "x"), ("a", 5, "w"), ("a", 1, "z"), ("b", 2, "q")],
                               "g string, v int, name string")
    got = sorted(tuple(r) for r in R.top_n_per_group(df, "g", [F.desc("v"), F.asc("name")], 2)
                 .select("g", "name", "rank").collect())
    assert got == [("a", "w", 1), ("a", "x", 2), ("b", "q", 1)]


def test_count_with_python_mapper_equals_native(spark):
    lines = spark.createDataFrame([("A,b",), ("a",), ("",), (None,)], "line string")
    py = python_mapper(lambda s: [w.lower() for w in s.split(",") if w])

    def native(c):
        return F.filter(F.split(F.lower(c), ","), lambda w: w != "")
    a = sorted(tuple(r) for r in count_with_mapper(lines, py).collect())
    b = sorted(tuple(r) for r in count_with_mapper(lines, native).collect())
    assert a == b == [("a", 2), ("b", 1)]


def test_filter_and_projection_helpers(spark):
    df = spark.createDataFrame([("Lomi", 1), ("lomi", 2), ("La", 3), (None, 4)], "n string, v int")
    assert [r[0] for r in R.filter_like(df, "n", "Lo%").collect()] == ["Lomi"]
    assert R.filter_rows(df, "v > 2").count() == 2
    assert R.drop_columns(df, "v").columns == ["n"]
    assert R.take(df, 2).count() == 2
    assert [r[1] for r in R.top_k(df, [F.desc("v")], 2).collect()] == [4, 3]
    assert R.resize(df, 3).rdd.getNumPartitions() == 3
    assert R.with_partition_id(df).columns[-1] == "partition_id"
    lines = spark.createDataFrame([("a\tb\tc\td",), ("a\tb\tc",), ("a\tb\tc\td\t",)], "l string")
    assert R.filter_field_count(lines, "l", "\t", 4).count() == 2


def test_keyword_chunks_cover_every_rule_row(spark):
    from tallyflow.plans.alerts import (alert_counts, alert_keywords, keyword_chunks,
                                        keyword_matches)
    # Rule rows and archive records made up for the test.
    rules = spark.createDataFrame([(f"k{i % 7}", 1) for i in range(23)] + [(None, 1), ("x", 0)],
                                  "keywords string, isenable int")
    chunks = keyword_chunks(rules, chunk_size=5)
    assert len(chunks) == 5
    assert sorted(r[0] for c in chunks for r in c.collect()) == sorted(f"k{i % 7}" for i in range(23))
    archive = spark.createDataFrame(
        [('{"hostname":"h","servicename":"s","logtype":"WARN","loginfo":"k1 and k3"}', "d"),
         ('{"hostname":"h","servicename":"s","logtype":"INFO","loginfo":"nothing"}', "d")],
        "logjson string, day string")
    small = keyword_matches(archive, rules, chunk_size=5).count()
    large = keyword_matches(archive, rules, chunk_size=1000).count()
    assert small == large == 7
    from tallyflow.plans.alerts import archive_records
    recs = archive_records(archive)
    assert [tuple(r)[-1] for r in alert_counts(
        recs, alert_keywords(rules), chunk_size=4).collect()] == [1]


def test_group_rows_values_json_levels_and_keyword_join(spark):
    from tallyflow.functions import filter_levels, json_fields
    from tallyflow.plans.alerts import match_keywords
    df = ints(spark, [1, 2, 3, 4, 5, None])
    rows = {r[0]: [x[0] for x in r[1]] for r in
            R.group_rows(df, F.pmod("v", F.lit(2))).collect()}
    assert rows == {0: [2, 4], 1: [1, 3, 5], None: [None]}
    kv = spark.createDataFrame([("a", 2), ("a", None), ("b", 1), ("a", 2)], "k string, v int")
    assert {r[0]: r[1] for r in R.group_values(kv, "k", "v").collect()} == \
        {"a": [None, 2, 2], "b": [1]}
    # Log lines made up for the test.
    logs = spark.createDataFrame([('{"logtype":"WARN","loginfo":"disk full"}',),
                                  ('{"logtype":"INFO"}',), ("not json",)], "j string")
    got = logs.select(json_fields("j", "logtype", "loginfo").alias("logtype", "loginfo"))
    assert [tuple(r) for r in got.collect()] == [("WARN", "disk full"), ("INFO", None),
                                                 (None, None)]
    assert filter_levels(got).count() == 1
    assert filter_levels(logs, "j", raw=True).count() == 1
    kws = spark.createDataFrame([("disk",), ("",), (None,), ("full",)], "keywords string")
    pairs = sorted(r["keywords"] for r in match_keywords(got.where("loginfo IS NOT NULL"), kws)
                   .collect())
    assert pairs == ["", "disk", "full"]


def test_alert_counts_same_with_one_or_many_keyword_chunks(spark):
    from tallyflow.plans.alerts import alert_counts, alert_keywords
    rnd = random.Random(11)
    words = ["disk", "timeout", "slow", "refused", "ok"]
    # Log records made up for the test, with repeats, nulls and a null host.
    rows = [(rnd.choice(["h1", "h2", None]), "svc", rnd.choice(["INFO", "WARN"]),
             rnd.choice([None, " ".join(rnd.sample(words, 2)), "nothing here"]))
            for _ in range(400)]
    logs = spark.createDataFrame(rows, "hostname string, servicename string, logtype string, "
                                       "loginfo string")
    rules = spark.createDataFrame([("disk", 1), ("slow", 1), ("refused", 1), ("ok", 0),
                                   ("timeout", 1)], "keywords string, isenable int")
    keywords = alert_keywords(rules)
    one = sorted(map(tuple, alert_counts(logs, keywords).collect()), key=str)
    many = sorted(map(tuple, alert_counts(logs, keywords, chunk_size=1).collect()), key=str)
    assert one == many
    want = Counter()
    for h, s, _, info in rows:
        want[(h, s)] += int(info is not None and any(w in info for w in ("disk", "slow", "refused",
                                                                          "timeout")))
    assert {(r[0], r[1]): r[3] for r in one} == dict(want)


def test_mean_is_the_same_however_rows_are_split(spark):
    from tallyflow.operators.extensions import mergeable_average
    rnd = random.Random(5)
    pay = spark.createDataFrame([("d", rnd.randrange(10 ** 7) / 100) for _ in range(3000)]
                                + [("big", 1e300), ("big", 3e300), ("none", None)],
                                "dept string, pay double")
    means = {tuple(sorted(tuple(r) for r in mergeable_average(
        pay.repartition(n), "pay", ["dept"]).where("avg IS NOT NULL").collect()))
        for n in (1, 3, 7, 16)}
    assert len(means) == 1 and dict((r[0], r[2]) for r in means.pop())["big"] == 2e300


def test_area_grid_has_every_pair(spark):
    from tallyflow.plans.clicks import area_product_grid
    clicks = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (9, 7)], "city_id long, product_id long")
    cities = spark.createDataFrame([(1, "n"), (2, None), (3, "n")], "city_id long, area string")
    products = spark.createDataFrame([(7,), (8,)], "product_id long")
    got = {tuple(r) for r in area_product_grid(clicks, cities, products).collect()}
    assert got == {("n", 7, 2), ("n", 8, 0), (None, 7, 0), (None, 8, 1)}


def test_fields_that_a_tender_line_lacks_are_empty(spark):
    lines = spark.createDataFrame([("\t" * 12,), ("lot-12345678",), ("lot-12345678",),
                                   ("short\tx",), ("lot-1\tcompany-1\t",)], "line string")
    assert sorted(map(tuple, clean_tender_pairs(lines).collect())) == [
        ("", ""), ("lot-1", "company-1"), ("lot-12345678", "")]

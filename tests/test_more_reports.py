"""Cascades, request peaks, running totals and recommendations against brute force."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from tallyflow.operators.relational import with_running_totals
from tallyflow.plans import alerts, clicks, requests, tenders


def test_running_totals_of_a_group_in_many_parts(spark):
    rng = random.Random(7)
    rows = [(g, i, rng.randint(-2, 9)) for g, n in (("hot", 400), ("b", 3), (None, 5), ("c", 1)) for i in range(n)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the parts small
    try:
        got = with_running_totals(spark.createDataFrame(rows, "g string, i int, v int"), "g",
                                  [F.desc("v"), F.asc("i")], "v").select("g", "i", "v", "place", "before", "total")
        found = {(r[0], r[1]): tuple(map(int, r[2:])) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    groups = defaultdict(list)
    for g, i, v in sorted(rows, key=lambda r: (-r[2], r[1])):
        groups[g].append((i, v))
    assert found == {(g, i): (v, k + 1, sum(x for _, x in rs[:k]), sum(x for _, x in rs))
                     for g, rs in groups.items() for k, (i, v) in enumerate(rs)}


def test_cascades_match_brute_force(spark):
    rng, start = random.Random(8), datetime(1969, 12, 31, 20)  # across the turn to positive times
    seen = [(rng.choice(["h1", "h1", "h1", "h2", None]), rng.choice(["a", "b", "c", None]),
             start + timedelta(seconds=60 * rng.randint(0, 700))) for _ in range(250)]
    seen += [("h3", "a", start), ("h3", "b", start), ("h4", "a", start), ("h4", "b", start + timedelta(minutes=10)),
             ("h4", "c", start + timedelta(minutes=10, seconds=1)), ("h4", "a", start)]
    rows = [("2026-03-01", json.dumps({"hostname": h, "servicename": s, "time": str(t), "loginfo": "disk full"}))
            for h, s, t in seen]
    rows.append(("2026-03-01", json.dumps({"hostname": "h3", "servicename": "b", "time": str(start), "loginfo": "ok"})))
    rules = spark.createDataFrame([("disk", 1), (None, 1), ("ok", 0)], "keywords string, isenable int")
    named = [x for x in seen if None not in x]
    total = Counter(s for _, s, _ in named)
    pairs = Counter((s, o) for h, s, t in named for o in "abc" if o != s and any(
        h == h2 and s2 == o and timedelta(0) < t2 - t <= timedelta(minutes=10) for h2, s2, t2 in named))
    got = alerts.alert_cascades(spark.createDataFrame(rows, "day string, logjson string"), rules)
    assert {tuple(r)[:4] for r in got.collect()} == {(s, o, n, total[s]) for (s, o), n in pairs.items()}


def test_request_peaks_match_brute_force(spark):
    rng, start = random.Random(9), datetime(1969, 12, 31, 23)
    rows = [(i, rng.choice(["hot", "hot", "x", None]), start + timedelta(seconds=rng.randint(0, 9000)))
            for i in range(400)]
    rows += [(1000, "edge", start), (1001, "edge", start + timedelta(seconds=300)), (1001, "edge",
                                                                                    start + timedelta(seconds=300))]
    times = defaultdict(list)
    for _, client, at in sorted(set(rows), key=lambda r: r[2]):
        times[client].append(at)
    expected = {(c, len(ts), *max(((sum(t <= u < t + timedelta(seconds=300) for u in ts), t) for t in ts),
                                  key=lambda x: (x[0], start - x[1]))) for c, ts in times.items() if c}
    got = requests.request_rate_peaks(spark.createDataFrame(
        rows, "request_id long, client_ip string, requested_at timestamp"))
    assert {tuple(r) for r in got.collect()} == expected


def test_recommended_products_are_new_to_the_user(spark):
    rows = [(1, "s1", 10), (1, "s1", 11), (2, "s2", 10), (2, "s2", 11), (2, "s2", 12), (3, "s3", 10),
            (None, "s4", 12), (None, "s4", 13), (4, "s5", 99), (3, "s6", None)]
    got = clicks.personal_recommendations(spark.createDataFrame(
        rows, "user_id long, session_id string, product_id long"))
    best = {(r["user_id"], r["rank"]): r["product_id"] for r in got.collect()}
    # 10 goes with 11 twice and with 12 once; 99 goes with nothing.
    assert best == {(1, 1): 12, (2, 1): 13, (3, 1): 11, (3, 2): 12}


def test_recommendation_candidates_are_not_shuffled(spark):
    rows = [(u, f"s{u}", p) for u in range(20) for p in range(u % 3, 6)]
    got = clicks.personal_recommendations(spark.createDataFrame(
        rows, "user_id long, session_id string, product_id long"), task_clicks=10)
    ranking, similar, _ = got._jdf.queryExecution().executedPlan().toString().partition("BroadcastHashJoin")
    assert similar and "Exchange" not in ranking
    assert {(r["user_id"] % 3, r["product_id"]) for r in got.collect()} == {(1, 0), (2, 0), (2, 1)}


def test_cover_bidders_lose_to_whoever_won_most(spark):
    a, b, c, d = ("COMPANY-" + x for x in "ABCD")
    bids = [(1, a), (1, b), (1, b), (2, a), (2, b), (3, a), (3, c), (4, b), (5, a), (5, b), (6, "junk")]
    awards = [(1, a), (2, c), (3, a), (3, c), (5, c), (5, d), (5, d), (9, b), (4, "-")]
    got = tenders.cover_bidders(spark.createDataFrame(bids, "lot int, company string"),
                                spark.createDataFrame(awards, "lot int, company string"))
    assert {tuple(r) for r in got.collect()} == {
        (a, 4, 2, 2, c, 2), (b, 4, 0, 3, c, 2), (c, 1, 1, 0, None, 0)}

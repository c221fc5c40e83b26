"""Trees, rings, sessions and sparse ranks against brute force on small made-up rows."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.graphs import connected_components, tree_positions
from tallyflow.plans import alerts, clicks, requests, tenders, topics, traffic
from tallyflow.session import InterimTables


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_positions_match_brute_force(spark, seed):
    rng = random.Random(seed)
    # A long chain, a manager with most people, trees below both, and a circle with people below it.
    boss = {i: i - 1 or None for i in range(1, 20)}
    boss |= {i: 5 for i in range(20, 60)} | {i: rng.randint(1, i - 1) for i in range(60, 90)}
    boss |= {100: 102, 101: 100, 102: 101, 103: 102, 104: 103, 200: None}
    level, below = {}, Counter()
    for node in boss:
        above, at = [], boss[node]
        while at and len(above) < len(boss):
            above, at = above + [at], boss[at]
        level[node] = None if at else len(above)
        below.update(above if not at else [])
    got = tree_positions(spark.createDataFrame(list(boss.items()), "node int, parent int"))
    assert {tuple(r) for r in got.collect()} == {
        (n, b, level[n], None if level[n] is None else below[n]) for n, b in boss.items()}


def test_trees_without_nodes_and_without_links(spark):
    none = spark.createDataFrame([], "node int, parent int")
    assert tree_positions(none).count() == 0
    single = spark.createDataFrame([(1, None)], "node int, parent int")
    assert [tuple(r) for r in tree_positions(single).collect()] == [(1, None, 0, 0)]


@pytest.mark.parametrize("seed", range(3))
def test_components_match_brute_force(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)]
    links += [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(170, 230)]
    links += [links[0], links[0][::-1], (300, 300), (None, 1)]
    root = {n: n for ab in links if None not in ab and ab[0] != ab[1] for n in ab}
    for a, b in links:
        if a in root and b in root:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    got = connected_components(spark.createDataFrame(links, "a int, b int"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(root.items())


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_interim_tables_remove_only_what_was_replaced(spark):
    tables = InterimTables(spark, "kept")
    first = tables.save("t", spark.range(3))
    other = tables.save("other", spark.range(5))
    second = tables.save("t", first.where("id > 0"))
    assert (second.count(), other.count()) == (2, 5)
    with pytest.raises(Exception, match="(?i)not.?exist"):
        first.collect()


def test_rings_need_wins_in_both_directions(spark):
    def lines(pairs):
        return tenders.clean_tender_pairs(spark.createDataFrame(
            [(f"LOT-{lot:08d}\t{c}",) for lot, c in pairs], "line string"))
    a, b, c, d, e = ("COMPANY-" + x for x in "ABCDE")
    awards = lines([(1, a), (2, a), (3, b), (4, b), (5, b), (6, b), (7, c), (8, c), (9, d), (10, d)])
    bids = lines([(1, b), (2, b), (3, a), (4, a), (5, c), (6, c), (7, b), (8, b), (9, e), (10, e)])
    got = {tuple(r) for r in tenders.bidding_rings(bids, awards).collect()}
    assert got == {(a, a, 3, 1), (b, a, 3, 2), (c, a, 3, 1)}
    assert tenders.bidding_rings(bids, awards, min_count=3).count() == 0


def test_lots_without_watched_companies_stay(spark):
    bids = spark.createDataFrame([("L1", "COMP-1"), ("L1", "COMP-1"), ("L1", "comp-1"), ("L2", "x"),
                                  ("L3", "COMP-1"), ("L3", "COMP-2 ")], "lot string, company string")
    watch = spark.createDataFrame([("COMP-1",), ("COMP-1",), ("COMP-2 ",), (None,), ("x",), ("",)],
                                  "company string")
    got = dict(map(tuple, tenders.lot_ring_activity(bids, watch).collect()))
    assert got == {"L1": 1, "L2": 0, "L3": 2}


@pytest.mark.parametrize("block", [3, 1000])
def test_also_clicked_in_blocks_matches_brute_force(spark, block):
    rng = random.Random(4)
    rows = [(f"s{rng.randint(0, 15)}", rng.randint(1, 9)) for _ in range(120)]
    rows += [("hot", p) for p in range(1, 40)] * 2 + [("hot", None), ("alone", 77)]
    baskets = defaultdict(set)
    for session, product in rows:
        baskets[session].add(product)
    together = Counter((p, q) for b in baskets.values() for p in b for q in b
                       if p != q and None not in (p, q))
    best = defaultdict(list)
    for (p, q), n in sorted(together.items(), key=lambda x: (-x[1], x[0][1])):
        best[p].append((q, n))
    got = clicks.also_clicked_products(
        spark.createDataFrame(rows, "session_id string, product_id long"), block=block)
    assert {tuple(r) for r in got.collect()} == {
        (p, k + 1, q, n) for p, found in best.items() for k, (q, n) in enumerate(found[:5])}


def test_gap_sessions_match_brute_force(spark):
    rng, day = random.Random(5), datetime(2026, 3, 1, 23, tzinfo=timezone.utc)
    rows = [(rng.choice(["a", "b", None]), day + timedelta(seconds=rng.randint(0, 40_000)))
            for _ in range(150)]
    # Exactly the gap joins; one microsecond more does not.
    rows += [("edge", day), ("edge", day + timedelta(minutes=10)), ("edge", day),
             ("edge", day + timedelta(minutes=20, microseconds=1))]
    expected, last = [], {}
    for key, at in sorted(rows, key=lambda r: r[1]):
        if key in last and at - last[key][2] <= timedelta(minutes=10):
            last[key][2:] = [at, last[key][3] + 1]
        else:
            last[key] = [key, at, at, 1]
            expected.append(last[key])
    got = alerts.gap_sessions(spark.createDataFrame(rows, "host string, at timestamp"), ["host"],
                              "at", 600)
    assert Counter((r[0], r[1].astimezone(timezone.utc), r[2].astimezone(timezone.utc), r[3])
                   for r in got.collect()) == Counter(map(tuple, expected))


@pytest.mark.parametrize("n, value, expected", [(446, 9, 0), (447, 9, 9), (8928, 9, 9), (8500, -9, -9),
                                                (8000, -9, 0)])
def test_silent_slots_count_in_the_percentile(spark, n, value, expected):
    start = datetime(2026, 3, 1)
    lines = [(f"d\t{value}\t[{start + timedelta(minutes=5 * i, seconds=i % 300)}]\tr",) for i in range(n)]
    got = traffic.domain_bandwidth_p95(spark.createDataFrame(lines, "line string")).collect()
    assert [tuple(r) for r in got] == [("d", "2026-03", expected)]


def test_bandwidth_parses_each_line_once_and_skips_lines_without_a_time(spark):
    # Made-up lines; the bytes of the untimed ones would overflow if they were summed.
    most, at = 2 ** 63 - 1, "[2026-02-28 23:59:59]"
    lines = [f"a\t{most}\t[2026-02-30 00:00:00]\tr", f"a\t{most}\t{at} \tr", f"a\t{most}", "a\tx\t" + at,
             f"b\t{most}\t{at[1:-1]}\tr", "", "\t\t", None, f"\t7\t{at}\tr", f"\t7\t{at}\tr"]
    got = traffic.domain_bandwidth_p95(spark.createDataFrame([(x,) for x in lines], "line string"), 0)
    assert {tuple(r) for r in got.collect()} == {("a", "2026-02", 0), ("", "2026-02", 14)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not any("split(" in step for step in plan.splitlines() if "Filter " in step)


def test_logged_times_are_real_dates_and_times_in_one_layout(spark):
    good = ["2024-02-29 00:00:00", "1900-02-28 23:59:59", "0000-01-01 00:00:00", "2026-03-08 02:30:00"]
    bad = ["2026-02-29 00:00:00", "1900-02-29 00:00:00", "2026-13-01 00:00:00", "2026-00-10 00:00:00",
           "2026-04-31 00:00:00", "2026-01-01 24:00:00", "2026-01-01 00:60:00", "2026-01-01 00:00:60",
           "2026-01-01", "2026-01-01T00:00:00", "2026-1-1 0:0:0", "2026-01-01 00:00:00.5", " 2026-01-01 00:00:00", ""]
    texts = [f"[{x}]" for x in good + bad] + [good[0], None]
    table = spark.createDataFrame([(x,) for x in texts], "t string")
    logged = table.select("t", traffic.logged_time(F.col("t")).alias("at"))
    assert {r["t"]: r["at"] for r in logged.collect()} == {x: x[1:-1] if i < len(good) else None
                                                           for i, x in enumerate(texts)}
    assert "gettimestamp" not in logged._jdf.queryExecution().optimizedPlan().toString()


def test_cover_bidders_match_brute_force_with_two_joins(spark):
    rng, codes = random.Random(8), [f"company{i}" for i in range(6)] + ["short", None]
    # Repeated pairs, lots with several winners or none, awards without a bid, null lots and codes.
    bids = [(rng.choice([*range(25), None]), rng.choice(codes)) for _ in range(150)]
    awards = [(rng.choice([*range(5, 35), None]), rng.choice(codes)) for _ in range(45)]
    winners, expected = defaultdict(set), {}
    for lot, code in awards:
        if lot is not None and code and len(code) > 5:
            winners[lot].add(code)
    for company in codes[:6]:
        lots = {lot for lot, code in bids if code == company}
        lost = [winners[lot] for lot in lots if winners[lot] and company not in winners[lot]]
        main = min(((-n, w) for w, n in Counter(w for each in lost for w in each).items()), default=(0, None))
        expected[company] = (len(lots), sum(company in winners[lot] for lot in lots), len(lost), main[1], -main[0])
    got = tenders.cover_bidders(*(spark.createDataFrame(rows, "lot int, company string").select(
        F.col("lot").cast("string"), "company") for rows in (bids, awards)))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    alone = tenders.cover_bidders(*(spark.createDataFrame(rows, "lot string, company string")
                                    for rows in ([("1", "company1")], [])))
    assert [tuple(r) for r in alone.collect()] == [("company1", 1, 0, 0, None, 0)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_lag_counts_messages_across_offset_gaps(spark):
    messages = spark.createDataFrame(
        [("t", 0, o) for o in (5, 6, 9, 20)] + [("t", 1, 3), ("other", 0, 1)],
        "topic string, partition int, offset long")
    positions = spark.createDataFrame(
        [("g", "t", 0, 7), ("h", "t", 0, 21), ("h", "t", 1, 0), ("g", "gone", 0, 4)],
        "group_id string, topic string, partitions int, offset long")
    assert {tuple(r) for r in topics.consumer_lag(messages, positions).collect()} == {
        ("g", "t", 0, 7, 21, 2), ("g", "t", 1, 3, 4, 1), ("h", "t", 0, 21, 21, 0), ("h", "t", 1, 0, 4, 1)}


def test_redelivered_requests_count_once(spark):
    at = datetime(2026, 3, 1, 23, 59, 59)
    rows = [(1, "d", at, "b", 404), (1, "d", at, "b", 404), (2, "d", at, "a", 500), (3, "d", at, None, None),
            (4, "d", at + timedelta(seconds=1), "b", 0), (5, "d", at, "a", 200), (6, "e", at, None, 599)]
    table = spark.createDataFrame(rows, "request_id long, domain string, requested_at timestamp, "
                                        "client_ip string, status int")
    assert {tuple(r) for r in requests.domain_client_report(table).collect()} == {
        ("d", 5, 2, "a", 2), ("e", 1, 0, None, 0)}
    errors = {(r[0], str(r[1])): tuple(r)[2:] for r in requests.domain_error_report(table).collect()}
    assert errors == {("d", "2026-03-01"): (4, 1, 1, 0.5), ("d", "2026-03-02"): (1, 0, 0, 0.0),
                      ("e", "2026-03-01"): (1, 0, 1, 1.0)}

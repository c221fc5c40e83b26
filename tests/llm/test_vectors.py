"""Clusters and codes of small made-up vectors against plain loops over whole numbers."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyflow.llm.clusters import closest_approach, cluster_vectors
from tallyflow.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id int, CLUSTER string"


def rows_for(seed, n, dims=8):
    """Vectors in loose groups, with ties, repeated rows and rows to leave out."""
    rng = random.Random(seed)
    spots = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(spots)], rng.choice([1, 2, None]))
            for i in range(n)]
    rows += [(n, rows[0][1], 1), (n + 1, [0.0] * dims, 2), (n + 2, [0.0] * dims, 2), rows[-1]]
    bad = [None, [], [1.0], [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [None] + [0.0] * (dims - 1)]
    rows += [(n + 3 + i, v, 1) for i, v in enumerate(bad)]
    return [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v], l, 7, "x")
            for i, v, l in rows]


def kept(rows, scale, dims=8):
    return [(i, [math.floor(scale * x) for x in v], l) for i, v, l, *_ in rows
            if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]


def far(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def improve(centres, vectors, rounds):
    for left in range(rounds, -1, -1):
        near = [min(range(len(centres)), key=lambda c: (far(v, centres[c]), c)) for v in vectors]
        groups = defaultdict(list)
        for c, v in zip(near, vectors):
            groups[c].append(v)
        if left:
            centres = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old
                       for c, old in enumerate(centres)]
    return centres, near


@pytest.mark.parametrize("n, k", [(300, 7), (3, 16)])
def test_clusters_match_plain_loops(spark, n, k):
    rows = rows_for(1, n)
    good = sorted(kept(rows, 64), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = [v for _, v, _ in good]
    centres, near = improve(vectors[:k], vectors, 3)
    cost = [far(v, centres[c]) for v, c in zip(vectors, near)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = sorted((i, c, d, sum(x for x, y in zip(cost, near) if y == c), sum(cost), names[c])
                      for (i, _, _), c, d in zip(good, near, cost))
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=k, dims=8).collect()
    assert sorted(tuple(r)[:6] for r in got) == expected
    assert n < 10 or sum(r["scans"] for r in got) < 3 * len(got)  # of four looks at each


def test_no_centre_comes_closer_than_the_sphere_allows():
    rng = np.random.default_rng(2)
    for _ in range(200):
        old = rng.normal(size=(5, 3)) * rng.choice([1, 5])
        new = old + rng.normal(size=(5, 3)) * rng.choice([0, 0.1, 2], size=(5, 1))
        radius = rng.uniform(0, 3, 5)
        closer = closest_approach(old, new, radius)
        assert (closer <= np.linalg.norm(new - old, axis=1).max() + 1e-9).all()
        for a in range(5):
            x = rng.normal(size=(400, 3))
            x = old[a] + x / np.linalg.norm(x, axis=1)[:, None] * radius[a] * rng.uniform(0, 1, (400, 1)) ** .2
            for j in set(range(5)) - {a}:
                shrunk = np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)
                assert shrunk.max() <= closer[a] + 1e-9


@pytest.mark.parametrize("n, entries, rounds", [(400, 32, 2), (400, 16, 5), (5, 64, 2)])
def test_codes_match_plain_loops(spark, n, entries, rounds):
    rows = rows_for(3, n)
    good = sorted(kept(rows, 256), key=lambda r: r[:2])
    books, codes, errors = [], ["" for _ in good], [0] * len(good)
    for p in range(4):
        parts = [v[2 * p:2 * p + 2] for _, v, _ in good]
        book, near = improve(parts[:entries], parts, rounds)
        books += [x for e in book for x in e]
        codes = [c + f"{e:02x}" for c, e in zip(codes, near)]
        errors = [d + far(v, book[e]) for d, v, e in zip(errors, parts, near)]
    by_label = defaultdict(int)
    for (_, _, label), e in zip(good, errors):
        by_label[label] += e
    name = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=entries,
                           rounds=rounds, dims=8).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(
        (i, c, e, by_label[l], name) for (i, _, l), c, e in zip(good, codes, errors))
    assert n < 10 or sum(r["searches"] for r in got) < (rounds + 1) * 4 * len(got)


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, 1, "x")], SCHEMA)
    assert cluster_vectors(none).count() == compress_vectors(none).count() == 0


def test_null_keys_have_rows_and_start_nothing_first(spark):
    rows = [(None, [0.5] * 8, 1, 0, "x"), (1, [0.25] * 8, None, 0, "x"), (2, [0.0] * 8, None, 0, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    clusters = {r["vec_id"]: r["cluster"] for r in cluster_vectors(table, k=2, dims=8).collect()}
    assert set(clusters) == {None, 1, 2} and clusters[None] != clusters[2]
    codes = {r["vec_id"]: r for r in compress_vectors(table, parts=4, entries=2, rounds=0, dims=8).collect()}
    assert [codes[i]["code"] for i in (1, 2, None)] == ["00" * 4, "01" * 4, "00" * 4]


def test_components_too_large_for_exact_sums_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30] * 8, 1, 0, "x")], SCHEMA)
    with pytest.raises(Exception, match="must stay under"):
        cluster_vectors(table, dims=8)

"""Groups of many near copies, some just below the limit, against all pairs."""

import random

from tallyflow.llm import near_duplicates


def test_a_large_group_of_near_copies_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 50)  # so that groups fill several blocks
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(5000)]  # made-up words
    base = rng.choices(vocabulary, k=120)
    texts = []
    for i in range(260):
        words = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 5, 7, 9])):
            words[at] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(vocabulary, k=60)) for _ in range(20)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(root))
    assert 2 < len(set(root)) < len(texts) - 100

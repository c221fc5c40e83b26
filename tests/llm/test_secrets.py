"""Secrets in texts made up for these tests; none was ever in use."""

import hashlib
import random
import re

import pytest

from tallyflow.llm.secrets import find_secrets, run_find_secrets, secret_literals, sensitivity

BASE = {"assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}


def base_spans(text):
    """The fixed patterns, applied as they read: match first, then drop what is too short."""
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                yield m.start(), order, kind, m.end()


def random_text(rng):
    pieces = ["token", "Secret", "API_key", "apikey", "passwd", "PASSWORD", "=", ":", " ", '"', "'", "é", "\n",
              "AKIA", "AKIAAKIA", "0123456789ABCDEFGH", "0123456789abcdef", "deadbeef", "x", "abc123", "K", "+"]
    return "".join(rng.choices(pieces, k=rng.randint(0, 60)))


def test_fixed_patterns_match_plain_regular_expressions(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", "token = \"" + "ab12" * 10 + "\"", "é" * 5 + "secret:abcdefg"]
    texts += [random_text(rng) for _ in range(500)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, "token=repeated", "x"), (None, "token=nobody", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, KEY string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = run_find_secrets(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    expected = []
    for i, text, _ in rows:
        spans = sorted(base_spans(text or ""))
        joined = ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
        counts = [sum(s[2] == kind for s in spans) for kind in BASE]
        expected.append((i, *counts, hashlib.sha256(joined.encode()).hexdigest(), joined))
    plain = [(*tuple(r)[:5], ",".join(s for s in r["spans"].split(",") if not s.startswith("literal")))
             for r in got]
    assert sorted(plain, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("text, secrets", [
    ('part = "9fK2-xQ7b"\ndb_pwd = part + "Lm4-Tz0p"', ["9fK2-xQ7b", "Lm4-Tz0p"]),
    ("a = 'q8W2e5R7'\nb = a\nc = ${b}\nexport USER_PWD=$c", ["q8W2e5R7"]),
    ("x = 'first-9Z'\npwd = x\nx = 'later-7Q'", ["first-9Z"]),  # a later value never reached pwd
    ('{"privateKey":\n  "Zx81kq9LmN02pQr7TtYw55aa"}', ["Zx81kq9LmN02pQr7TtYw55aa"]),
    ("connect(user='ana12345', pwd='s3cr3t-Pass')", ["s3cr3t-Pass"]),
    ("pwd = 'a1b' 'c2d'", ["a1b", "c2d"]),
    ("pwd: s3cr3tPass9", ["s3cr3tPass9"]),
    ("pwd: remember", []), ("pwd = 'changeme'", []), ("pwd = ask('s3cr3t-Pass')", []),
    ("pwd_hint = 'My-F1rst-Dog'", []), ("colour = 's3cr3t-Pass'", []), ("pwd == 's3cr3t-Pass'", []),
    ("pwd = pwd + pwd", []), ("", []),
])
def test_literals_that_reach_a_sensitive_name(text, secrets):
    assert [text.encode()[a:b].decode() for a, b in sorted(secret_literals(text.encode()))] == secrets


def test_names_about_secrets_are_not_secret():
    assert sensitivity("DB_PASSWORD") == sensitivity("clientSecret") == 1
    assert sensitivity("api_key") >= 0.6 > sensitivity("key")
    assert sensitivity("tokenCount") == sensitivity("password_file") == 0


def test_places_are_code_points_and_covered_literals_are_left_out(spark):
    text = "é€😀 pwd='s3cr3t-Pass' token='abcdef123' password='abcdef!23'"
    row = find_secrets(spark.createDataFrame([("k", text)], "id string, body string"), "id", "body").first()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row["secrets"]] == [
        ("literal", "s3cr3t-Pass"), ("assign", "token='abcdef123"), ("assign", "password='abcdef"),
        ("literal", "abcdef!23")]


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0

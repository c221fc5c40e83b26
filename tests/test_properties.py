"""Column functions against plain-Python statements of the same rules, on random text."""

import re
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyflow.functions import number_or_default, parse_double, parse_long, split_fields

TEXT = st.text(alphabet=st.sampled_from(["a", "B", ",", "\t", " ", "é", "1", "-", "+", "."]),
               max_size=12)
SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def jvm_split(s: str, sep: str) -> list[str]:
    """The JVM split without a limit: trailing empty pieces dropped, "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_long(s: str):
    t = s.strip("".join(chr(i) for i in range(0x21)))
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(1 << 63) <= v < (1 << 63) else None


def java_double(s: str):
    t = s.strip("".join(chr(i) for i in range(0x21)))
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=300))
def test_split_matches_jvm_rules(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    for sep in (",", "\t"):
        got = [r[0] for r in df.select(split_fields("s", sep)).collect()]
        assert got == [jvm_split(s, sep) for s in lines]


NUMBERS = st.one_of(TEXT, st.integers(min_value=-(1 << 70), max_value=1 << 70).map(str),
                    st.floats(allow_nan=False, allow_infinity=False).map(repr))


@SETTINGS
@given(st.lists(NUMBERS, min_size=1, max_size=300))
def test_number_parsers_match_reference(spark, values):
    df = spark.createDataFrame([(s,) for s in values], "s string")
    rows = df.select(parse_long("s"), parse_double("s"), number_or_default("s", "bigint", 0)) \
        .collect()
    for s, (lng, dbl, dflt) in zip(values, rows):
        assert lng == java_long(s), s
        want = java_double(s)
        assert (dbl is None and want is None) or dbl == want, s
        assert dflt == (java_long(s) if java_long(s) is not None else 0), s


INT_TOKENS = ["7499", "-3", "+12", " 7", "99999999999", "", "x", "0"]
DATE_TOKENS = ["1981-2-20", "2019-13-45", "1981/2/20", "2019-1-", "2019-1-5-", "", "2019- 1-2"]
DEC_TOKENS = ["1600", " 2.5 ", "1e3", "n/a", "", ".5", "-3.", "1,5"]
TEXT_TOKENS = ["ALLEN", "", "é", "a b"]


def as_float(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def strict_reference(line: str):
    sentinel = (-1, 0, 0, 0, "", "", 0, "", 0.0, 0.0, 0)
    f = line.split("\t", 7)

    def whole(s):
        if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if -(1 << 31) <= v < (1 << 31) else None
    if len(f) < 8:
        return sentinel
    d = f[4].split("-")
    y, m, dd = (whole(d[i]) if i < len(d) else None for i in range(3))
    vals = [whole(f[0]), y, m, dd, whole(f[3]), java_double(f[5]), java_double(f[6]), whole(f[7])]
    if any(v is None for v in vals):
        return sentinel
    return (vals[0], y, m, dd, f[1], f[2], vals[4], f[4], as_float(vals[5]), as_float(vals[6]),
            vals[7])


LINE = st.builds(
    lambda parts, n: "\t".join(parts[:n]),
    st.tuples(st.sampled_from(INT_TOKENS), st.sampled_from(TEXT_TOKENS),
              st.sampled_from(TEXT_TOKENS), st.sampled_from(INT_TOKENS),
              st.sampled_from(DATE_TOKENS), st.sampled_from(DEC_TOKENS),
              st.sampled_from(DEC_TOKENS), st.sampled_from(INT_TOKENS + ["30\textra"])),
    st.integers(min_value=0, max_value=8))


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=300))
def test_strict_reader_matches_reference(spark, lines):
    from tallyflow.sources import parse_staff_strict
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [tuple(r) for r in parse_staff_strict(df).collect()]
    assert got == [strict_reference(s) for s in lines]


def lenient_reference(line: str):
    f = jvm_split(line, "\t")

    def get(i):
        return f[i] if i < len(f) else ""

    def whole(s):
        v = java_long(s)
        return v if v is not None and -(1 << 31) <= v < (1 << 31) else 0
    birth = get(4)
    return (whole(get(0)), get(1), get(2), get(3), birth, birth.split("-", 1)[0],
            java_double(get(5)) or 0.0, java_double(get(6)) or 0.0, whole(get(7)))


@SETTINGS
@given(st.lists(LINE.map(lambda s: s + "\t" if len(s) % 5 == 0 else s), min_size=1,
                max_size=300))
def test_lenient_reader_matches_reference(spark, lines):
    from tallyflow.sources import parse_staff_lenient
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [tuple(r) for r in parse_staff_lenient(df).collect()]
    assert got == [lenient_reference(s) for s in lines]


VALUES = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), max_size=60)


@SETTINGS
@given(VALUES, VALUES)
def test_set_operations_match_multisets(spark, left, right):
    from tallyflow.operators.relational import intersect, subtract
    a = spark.createDataFrame([(v,) for v in left], "v int")
    b = spark.createDataFrame([(v,) for v in right], "v int")

    def key(v):
        return (v is None, v or 0)
    got = sorted((r[0] for r in subtract(a, b).collect()), key=key)
    assert got == sorted((v for v in left if v not in set(right)), key=key)
    got = sorted((r[0] for r in intersect(a, b).collect()), key=key)
    assert got == sorted(set(left) & set(right), key=key)


PAIRS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                           st.one_of(st.none(), st.integers(0, 3))), max_size=50)


@SETTINGS
@given(PAIRS, PAIRS)
def test_cogroup_matches_brute_force(spark, left, right):
    from tallyflow.operators.relational import cogroup
    a = spark.createDataFrame(left, "k int, va int")
    b = spark.createDataFrame(right, "k int, vb int")

    def key(v):
        return (v is not None, v or 0)
    want = {}
    for side, rows in ((0, left), (1, right)):
        for k, v in rows:
            want.setdefault(k, ([], []))[side].append(v)
    want = {k: (sorted(x, key=key), sorted(y, key=key)) for k, (x, y) in want.items()}
    got = {r[0]: (r[1], r[2]) for r in cogroup(a, b, "k", "va", "vb", "l", "r").collect()}
    assert got == want

"""Column functions on small rows built here, including odd ones."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tallyflow.functions import (
    contains_any, date_parts, decode_payload, escape_metric_tag, event_time, number_or_default,
    parse_double, parse_int, parse_log_record, prefix, series_key, split_fields, strip_brackets)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {dtype}")


def test_split_drops_trailing_empty_pieces(spark):
    df = one_col(spark, ["a,,b,,", ",a", "", ",,", None, "x"])
    got = [r[0] for r in df.select(split_fields("s", ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x"]]


def test_split_with_limit_keeps_rest_and_trailing_empties(spark):
    df = one_col(spark, ["1\t2\t3\t4", "1\t2\t", ""])
    got = [r[0] for r in df.select(split_fields("s", "\t", limit=3)).collect()]
    assert got == [["1", "2", "3\t4"], ["1", "2", ""], [""]]


def test_split_separator_is_literal(spark):
    df = one_col(spark, ["a.b|c.", "a|b"])
    assert [r[0] for r in df.select(split_fields("s", ".")).collect()] == [["a", "b|c"], ["a|b"]]
    assert [r[0] for r in df.select(split_fields("s", "|")).collect()] == [["a.b", "c."], ["a", "b"]]


def test_long_parse_defaults(spark):
    df = one_col(spark, [" 12 ", "+5", "12'", "12.5", "", "-", "99999999999999999999", "-7", None])
    got = [r[0] for r in df.select(number_or_default("s", "bigint", 0)).collect()]
    assert got == [12, 5, 0, 0, 0, 0, 0, -7, 0]


def test_decimal_parse(spark):
    df = one_col(spark, ["1600", " 2.5 ", "1e3", "n/a", "", ".5", "-3.", "1,5"])
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    assert got == [1600.0, 2.5, 1000.0, None, None, 0.5, -3.0, None]


def test_date_parts_no_calendar_check(spark):
    df = one_col(spark, ["1981-2-20", "2019-13-45", "1981/2/20", "2019- 1-2", "2019-1"])
    got = [tuple(r) for r in df.select(*date_parts("s")).collect()]
    assert got == [(1981, 2, 20), (2019, 13, 45), (None, None, None), (2019, None, 2),
                   (2019, 1, None)]


def test_prefix_and_brackets(spark):
    df = one_col(spark, ["[2026-03-01 00:00:01]", "plain", "[", "[]"])
    assert [r[0] for r in df.select(strip_brackets("s")).collect()] == \
        ["2026-03-01 00:00:01", "plain", "[", ""]
    assert [r[0] for r in df.select(prefix("s", 2)).collect()] == ["[2", "pl", "[", "[]"]


def test_contains_any_null_and_empty_keywords(spark):
    df = spark.createDataFrame([("disk timeout",), (None,), ("ok",)], "msg string")
    kws = F.array(F.lit("disk"), F.lit(None).cast("string"))
    assert [r[0] for r in df.select(contains_any("msg", kws)).collect()] == [True, False, False]
    empty = F.array(F.lit(""))
    assert [r[0] for r in df.select(contains_any("msg", empty)).collect()] == [True, False, True]


def test_series_key_prints_null_and_escapes(spark):
    df = spark.createDataFrame([("a b", None, "x=y,z")], "h string, s string, t string")
    key = df.select(escape_metric_tag(series_key("h", "s", "t"))).first()[0]
    assert key == "a\\ b_null_x\\=y\\,z"


def test_decode_payload_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok\xffz"),), (bytearray(b""),), (None,)], "b binary")
    assert [r[0] for r in df.select(decode_payload("b")).collect()] == ["ok�z", "", None]


def test_parse_log_record_objects_only(spark):
    df = one_col(spark, ["{}", "{bad", "", "null", "[1]", '{"logtype":"WARN","x":1}', None])
    got = [r[0] for r in df.select(parse_log_record("s")).collect()]
    assert got[0] is not None and all(v is None for v in got[0])
    assert got[1:5] == [None, None, None, None]
    assert got[5]["logtype"] == "WARN" and got[5]["hostname"] is None
    assert got[6] is None


def test_event_time_formats(spark):
    df = one_col(spark, ["2026-03-01 00:00:07", "2026-03-01T00:00:07,250", "2026-13-01 00:00:00",
                         "2026-03-01 00:00:07\n", None])
    got = [r[0] for r in df.select(event_time("s").cast("double")).collect()]
    base = datetime(2026, 3, 1, 0, 0, 7, tzinfo=timezone.utc).timestamp()
    assert got == [base, base + 0.25, None, None, None]


def test_event_time_does_not_depend_on_session_zone(spark):
    # The second time falls in New York's daylight-saving gap.
    df = one_col(spark, ["2026-03-01 12:00:07", "2026-03-08 02:30:00", "2026-07-01T23:59:59,500"])
    utc = [r[0] for r in df.select(event_time("s").cast("double")).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = [r[0] for r in df.select(event_time("s").cast("double")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
    assert utc[0] == datetime(2026, 3, 1, 12, 0, 7, tzinfo=timezone.utc).timestamp()
    assert utc[1] == datetime(2026, 3, 8, 2, 30, 0, tzinfo=timezone.utc).timestamp()


def test_only_a_single_json_object_is_a_log_record(spark):
    # Made-up payloads: trailing text, two objects and single quotes are not records.
    texts = ['{"logtype":"A"}', "{}", '{"logtype":"A"} junk', '{"logtype":"A"}{"logtype":"B"}',
             "{'logtype':'A'}", "null", "", "[{}]", None, '{"logtype":"A"},{"logtype":"B"}']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    from tallyflow.functions.logs import with_log_fields
    assert sorted(r["i"] for r in with_log_fields(df, "t").collect()) == [0, 1]


def test_each_invalid_byte_becomes_one_mark(spark):
    from tallyflow.functions import decode_payload
    # Deliberately broken UTF-8, made up for the test.
    cases = {b"a\xe2\x82z": "a\ufffd\ufffdz", b"\xff\xc3\xa9\n\x80": "\ufffd\u00e9\n\ufffd",
             b"\xed\xa0\x80": "\ufffd" * 3, b"\xf0\x9f\x98\x80\xc0": "\U0001f600\ufffd",
             b"": "", "\u00e9\u20ac".encode(): "\u00e9\u20ac", None: None}
    df = spark.createDataFrame([(bytearray(k) if k is not None else None,) for k in cases],
                               "v binary")
    got = {None if r[0] is None else bytes(r[0]): r[1]
           for r in df.select("v", decode_payload("v")).collect()}
    assert got == cases


def test_only_one_json_object_is_a_log_record(spark):
    from tallyflow.functions import with_log_fields
    # Log texts made up for the test.
    texts = ['{"logtype":"A"}', "{}", '{"logtype":"A"} junk', '{"logtype":"A"}{"logtype":"B"}',
             '{"logtype":"A"}] junk', '{"logtype":"A"},{"logtype":"B"}', "{'logtype':'A'}", "null", "[]", "3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    assert [r["j"] for r in with_log_fields(df, "j").collect()] == texts[:2]


def test_lower_text_returns_plain_strings(spark):
    from tallyflow.functions import lower_text
    df = spark.createDataFrame([("TITL\u00c9",), (None,)], "v string").select(
        lower_text(F.col("v")).alias("v"))
    assert [r[0] for r in df.collect()] == ["titl\u00e9", None]
    assert df.schema["v"].dataType.simpleString() == "string"


def test_a_line_end_is_no_part_of_a_number(spark):
    df = one_col(spark, ["7", "7\r", "7\n", "-7"])
    for parse, cast in ((parse_int, int), (parse_double, float)):
        got = [r[0] for r in df.select(parse("s", trim=False)).collect()]
        assert got == [cast(7), None, None, cast(-7)]

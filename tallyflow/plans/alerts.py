"""Service-log analysis: levels, keyword alerts and metric lines.

Records are JSON objects with ``hostname``, ``servicename``, ``time``,
``logtype`` and ``loginfo``. They arrive either as topic messages (binary key
and value) or as a day-partitioned archive table of JSON text.

Keyword rules are a table that people maintain. Jobs that need each match
broadcast it in chunks of a bounded size; jobs that only ask whether a record
matches ship the keywords with the plan. Neither shuffles the log data.

Two alert semantics coexist on purpose:

* per keyword (:func:`daily_keyword_counts`): a record counts once for each
  rule row whose keyword it contains, only for WARN and ERROR records;
* per record (:func:`alert_counts`): a record counts once if it contains any
  enabled keyword, at any level, and every host and service seen gets a row,
  zeros included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions import (
    ALERT_LEVELS, cell, contains_any, decode_payload, event_time, once_if, with_log_fields)
from tallyflow.operators.relational import with_global_position
from tallyflow.plans.tables import load
from tallyflow.session import scratch_dir
from tallyflow.sinks.jdbc import StatementExecutor, append_jdbc
from tallyflow.sinks.metrics import write_metric_lines
from tallyflow.sources.files import read_table

# Keywords in one broadcast table, and in one array literal of a plan.
MAX_KEYWORDS = 100_000
LITERAL_KEYWORDS = 1000
GROUP_KEYS = ("hostname", "servicename")
LEVEL_KEYS = ("hostname", "servicename", "logtype")


# ---------------------------------------------------------------- rules

def enabled_keywords(rules: DataFrame) -> DataFrame:
    """Keywords of rules switched on (``isenable = 1``), duplicates and nulls kept."""
    return rules.where(F.col("isenable") == 1).select("keywords")


def alert_keywords(rules: DataFrame) -> list[str]:
    """The distinct enabled keywords, without null, as a snapshot on the driver."""
    words = enabled_keywords(rules).where(F.col("keywords").isNotNull()).distinct()
    return [r[0] for r in words.collect()]


def keyword_chunks(rules: DataFrame, chunk_size: int = MAX_KEYWORDS) -> list[DataFrame]:
    """Enabled, non-null keywords split into tables of at most ``chunk_size`` rows.

    Each chunk is small enough to broadcast; together they hold every rule
    row, so matching chunk by chunk is exact however long the rule list is.
    """
    kw = enabled_keywords(rules).where(F.col("keywords").isNotNull())
    n = kw.count()
    if n <= chunk_size:
        return [kw]
    chunks = -(-n // chunk_size)
    # Positions in keyword order; equal keywords are interchangeable, so every
    # chunk holds the same multiset of keywords each time it is evaluated.
    numbered = with_global_position(kw, ["keywords"], "__pos") \
        .withColumn("__chunk", F.floor((F.col("__pos") - 1) / chunk_size))
    return [numbered.where(F.col("__chunk") == i).select("keywords") for i in range(chunks)]


def contains_keyword(text: str, keywords: Sequence[str], chunk_size: int = LITERAL_KEYWORDS
                     ) -> Column:
    """Whether the column ``text`` contains any of the keywords; false for a null text.

    The keywords go with the plan as array literals of ``chunk_size``, any number of them.
    """
    hit = F.lit(False)
    for at in range(0, len(keywords), chunk_size):
        hit = hit | contains_any(F.col(text), F.lit(list(keywords[at:at + chunk_size])))
    return hit


# ---------------------------------------------------------------- records

def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic messages with key and value decoded as UTF-8 text."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           decode_payload("key").alias("key"),
                           decode_payload("value").alias("value"))


def parse_role_logs(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, with the five log fields.

    The record's ``time`` becomes ``linetimestamp``; unparseable values drop.
    """
    decoded = messages.select("topic", "partition", "offset",
                              decode_payload("value").alias("__json"))
    parsed = with_log_fields(decoded, "__json", time_name="linetimestamp")
    return parsed.select("topic", "partition", "offset", "hostname", "servicename",
                         "linetimestamp", "logtype", "loginfo")


def archive_records(archive: DataFrame, day: str | Sequence[str] | None = None) -> DataFrame:
    """Archive rows whose ``logjson`` is a JSON object, with the five log fields."""
    if day is not None:
        days = [day] if isinstance(day, str) else list(day)
        archive = archive.where(F.col("day").isin(days))
    return with_log_fields(archive.select("day", "logjson"), "logjson").drop("logjson")


def warn_error_messages(archive: DataFrame, day: str | Sequence[str] | None = None) -> DataFrame:
    """Level and message of each WARN or ERROR record, per landing day."""
    return archive_records(archive, day).where(F.col("logtype").isin(*ALERT_LEVELS)) \
        .select("day", "logtype", "loginfo")


def match_keywords(texts: DataFrame, keywords: DataFrame, text: str = "loginfo",
                   keyword: str = "keywords", chunk_size: int = MAX_KEYWORDS) -> DataFrame:
    """One row per text row and keyword row where the text contains the keyword.

    A theta join: the keyword table is broadcast in bounded chunks and each
    chunk is matched with a nested-loop join, so the texts are never shuffled.
    A null text or keyword matches nothing; an empty keyword matches any text.
    """
    kw = keywords.select(F.col(keyword).alias("keywords")).where(F.col("keywords").isNotNull())
    rules = kw.withColumn("isenable", F.lit(1))
    out = None
    for chunk in keyword_chunks(rules, chunk_size):
        b = F.broadcast(chunk.withColumnRenamed("keywords", "__kw"))
        part = texts.join(b, texts[text].contains(b["__kw"])).withColumnRenamed("__kw", keyword)
        out = part if out is None else out.unionByName(part)
    return out


def keyword_matches(archive: DataFrame, rules: DataFrame,
                    day: str | Sequence[str] | None = None,
                    chunk_size: int = MAX_KEYWORDS) -> DataFrame:
    """One row per WARN or ERROR record and enabled rule row whose keyword it contains.

    A nested-loop join against each broadcast keyword chunk; the records are
    never shuffled.
    """
    records = warn_error_messages(archive, day).where(F.col("loginfo").isNotNull())
    out = None
    for chunk in keyword_chunks(rules, chunk_size):
        kw = F.broadcast(chunk)
        part = records.join(kw, records["loginfo"].contains(kw["keywords"])) \
            .select("day", "loginfo", "keywords")
        out = part if out is None else out.unionByName(part)
    return out


def daily_keyword_counts(archive: DataFrame, rules: DataFrame,
                         day: str | Sequence[str] | None = None) -> DataFrame:
    """Per landing day and keyword, the number of matching (record, rule row) pairs."""
    return (keyword_matches(archive, rules, day).groupBy("day", "keywords")
            .agg(F.count(F.lit(1)).alias("key_count"))
            .select("keywords", "key_count", F.col("day").alias("key_day")))


# ---------------------------------------------------------------- counts

def level_counts(logs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Records per ``keys``, host, service and level; nulls are groups of their own."""
    return logs.groupBy(*keys, *LEVEL_KEYS).agg(F.count(F.lit(1)).alias("count"))


def alert_counts(logs: DataFrame, keywords: Sequence[str], keys: Sequence[str] = (),
                 chunk_size: int = LITERAL_KEYWORDS) -> DataFrame:
    """Per ``keys``, host and service: records containing any of the keywords, zeros included.

    Every record is tested once, in one pass. No rows at all without keywords.
    """
    group = [*keys, *GROUP_KEYS]
    hit = contains_keyword("loginfo", keywords, chunk_size).cast("long")
    counts = logs.where(F.lit(len(keywords) > 0)).groupBy(*group).agg(F.sum(hit).alias("count"))
    return counts.select(*group, F.lit("alert").alias("logtype"), "count")


def monitor_counts(logs: DataFrame, rules: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Level counts followed by alert counts, in one table of (host, service, logtype, count)."""
    return level_counts(logs, keys).unionByName(alert_counts(logs, alert_keywords(rules), keys))


def archive_level_counts(archive: DataFrame) -> DataFrame:
    """Daily records per host, service and level over the archive."""
    return level_counts(archive_records(archive), ["day"]).withColumnRenamed("count", "records")


def archive_daily_alerts(archive: DataFrame, rules: DataFrame) -> DataFrame:
    """Per day, host and service: records of any level containing an enabled keyword."""
    counts = alert_counts(archive_records(archive), alert_keywords(rules), ["day"])
    return counts.select("day", "hostname", "servicename", F.col("count").alias("alerts"))


# Levels that count as errors in the error-rate report.
ERROR_LEVELS = ("ERROR", "FATAL")


def error_rate_by_service(archive: DataFrame) -> DataFrame:
    """Per landing day, host and service: records, ERROR/FATAL records and their share."""
    recs = archive_records(archive)
    is_error = F.col("logtype").isin(*ERROR_LEVELS).cast("long")
    counts = recs.groupBy("day", *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(is_error), F.lit(0)).alias("errors"))
    return counts.withColumn("error_rate", F.col("errors") / F.col("records"))


def gap_sessions(events: DataFrame, keys: Sequence[str], time: str, gap_seconds: float) -> DataFrame:
    """Runs of events of one key in which no event is more than the gap after the one before.

    Returns the keys, ``started_at``, ``ended_at`` and ``events``; null keys are
    keys of their own. Events are first summed in cells as long as the gap,
    which can't be torn apart. So only cells, not events, are put in order, and
    a key with a third of all events costs no more than its time span.
    """
    gap = int(gap_seconds * 1_000_000)
    at = F.unix_micros(time)
    cells = events.groupBy(*keys, cell(at, max(gap, 1)).alias("cell")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("events"))
    in_time = Window.partitionBy(*keys).orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    runs = cells.withColumn("begins", begins.cast("int")).withColumn(
        "run", F.sum("begins").over(in_time))
    return runs.groupBy(*keys, "run").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"),
        F.timestamp_micros(F.max("last")).alias("ended_at"), F.sum("events").alias("events")).drop("run")


def timed_alerts(archive: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, service and time (``at``) of records of any level that contain an enabled keyword.

    The time is the one that the record names; without a readable one it is left out.
    """
    keywords = alert_keywords(rules)
    # A condition on a generated value: for a filter, the optimizer would parse each record again.
    return archive_records(archive).select(*GROUP_KEYS, once_if(F.when(
        contains_keyword("loginfo", keywords), event_time("time"))).alias("at"))


def alert_incidents(archive: DataFrame, rules: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Alerts of each host and service, joined into incidents while gaps last up to ``gap_minutes``."""
    return gap_sessions(timed_alerts(archive, rules), GROUP_KEYS, "at", gap_minutes * 60) \
        .withColumnRenamed("events", "alerts")


def alert_cascades(archive: DataFrame, rules: DataFrame, span_minutes: float = 10) -> DataFrame:
    """Which service's alerts are followed by another one's on the same host within the span.

    ``followed`` counts alerts of ``service`` with at least one later alert of
    ``next_service``, and ``share`` is their part of all its alerts.

    Time is cut into cells as long as the span. A follower is then either a
    later alert of the same cell or one early in the next, so each service needs
    only its last alert of a cell and its first of the next: alerts are never
    paired with each other.
    """
    span = int(span_minutes * 60_000_000)
    alerts = timed_alerts(archive, rules).where("hostname IS NOT NULL AND servicename IS NOT NULL") \
        .groupBy(*GROUP_KEYS, F.unix_micros("at").alias("at")).agg(F.count("*").alias("n")) \
        .withColumn("cell", cell(F.col("at"), span))
    here = alerts.select("hostname", F.col("servicename").alias("next_service"), "cell", "at")
    followers = here.withColumn("late", F.col("at")).withColumn("early", F.lit(None).cast("long")).unionByName(
        here.withColumn("cell", F.col("cell") - 1).withColumn("late", F.lit(None).cast("long"))
        .withColumn("early", F.col("at"))).groupBy("hostname", "cell", "next_service").agg(
            F.max("late").alias("late"), F.min("early").alias("early"))
    follows = F.coalesce(F.col("late") > F.col("at"), F.lit(False)) | F.coalesce(
        F.col("early") <= F.col("at") + span, F.lit(False))
    pairs = alerts.join(followers, ["hostname", "cell"]).where(
        (F.col("servicename") != F.col("next_service")) & follows)
    totals = alerts.groupBy(F.col("servicename").alias("service")).agg(F.sum("n").alias("alerts"))
    return pairs.groupBy(F.col("servicename").alias("service"), "next_service").agg(
        F.sum("n").alias("followed")).join(totals, "service").withColumn(
            "share", F.col("followed") / F.col("alerts"))


def log_message_patterns(archive: DataFrame) -> DataFrame:
    """Archived messages that differ only in their numbers, as one pattern with its figures.

    A pattern is the message's first line with each run of digits as ``#``. Per
    pattern: records, those at level WARN or ERROR, different hosts, and the
    first and last landing day. Records without a message are left out.
    """
    line = F.regexp_replace(F.substring_index("loginfo", "\n", 1), "[0-9]+", "#")
    per_host = archive_records(archive).groupBy(line.alias("pattern"), "hostname").agg(
        F.count("*").alias("records"), F.count_if(F.col("logtype").isin(*ALERT_LEVELS)).alias("serious"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return per_host.where("pattern IS NOT NULL").groupBy("pattern").agg(
        F.sum("records").alias("records"), F.sum("serious").alias("warn_error_records"),
        F.count("hostname").alias("hosts"), F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"))


# ---------------------------------------------------------------- runs over a data folder

def run_enabled_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return enabled_keywords(load(spark, folder, "alert_rules"))


def run_warn_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    return warn_error_messages(load(spark, folder, "role_log_archive"))


def run_keyword_matches(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_matches(load(spark, folder, "role_log_archive"),
                           load(spark, folder, "alert_rules"))


def run_daily_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_keyword_counts(load(spark, folder, "role_log_archive"),
                                load(spark, folder, "alert_rules"))


def run_archive_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return archive_level_counts(load(spark, folder, "role_log_archive"))


def run_archive_daily_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return archive_daily_alerts(load(spark, folder, "role_log_archive"),
                                load(spark, folder, "alert_rules"))


def run_alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return alert_incidents(load(spark, folder, "role_log_archive"),
                           load(spark, folder, "alert_rules"))


def run_alert_cascades(spark: SparkSession, folder: str) -> DataFrame:
    return alert_cascades(load(spark, folder, "role_log_archive"), load(spark, folder, "alert_rules"))


def run_log_message_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return log_message_patterns(load(spark, folder, "role_log_archive"))


def run_error_rate_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return error_rate_by_service(load(spark, folder, "role_log_archive"))


def run_parse_role_logs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_role_logs(load(spark, folder, "log_messages"))


def run_decode_message_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(load(spark, folder, "log_messages"))


def run_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Level and alert counts of the whole message table as one batch of metric lines,
    written as text to a scratch folder and read back."""
    logs = parse_role_logs(load(spark, folder, "log_messages"))
    out = scratch_dir(spark, "metric-lines")
    write_metric_lines(monitor_counts(logs, load(spark, folder, "alert_rules")), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def daily_keyword_counts_for_day(spark: SparkSession, table: str, rules: DataFrame,
                                 day: str) -> DataFrame:
    """One day's keyword counts, reading only that day's partition of ``table``."""
    return daily_keyword_counts(read_table(spark, table, day), rules)


def append_daily_keyword_counts(spark: SparkSession, table: str, rules: DataFrame, day: str,
                                db_url: str, count_table: str, execute: StatementExecutor,
                                user: str | None = None, password: str | None = None,
                                driver: str | None = None, quote: str = '"') -> None:
    """Append one day's keyword counts to the relational ``count_table`` in one transaction.

    The counts are computed once, staged in parallel and moved with a single
    ``INSERT``. Re-running a day appends its rows again, as an append log does.
    ``quote`` quotes column names; use ``""`` for a table whose columns were
    created unquoted.
    """
    counts = daily_keyword_counts_for_day(spark, table, rules, day)
    append_jdbc(counts, db_url, count_table, execute, user, password, driver,
                column_types="keywords VARCHAR(1024), key_day VARCHAR(10)", quote=quote)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECORDS = """
rec AS (SELECT day, json_extract_string(logjson, '$.hostname') AS hostname,
          json_extract_string(logjson, '$.servicename') AS servicename,
          json_extract_string(logjson, '$.logtype') AS logtype,
          json_extract_string(logjson, '$.loginfo') AS loginfo
        FROM role_log_archive
        WHERE json_valid(logjson) AND json_type(logjson) = 'OBJECT'),
kw AS (SELECT keywords FROM alert_rules WHERE isenable = 1 AND keywords IS NOT NULL)"""

ENABLED_KEYWORDS_SQL = "SELECT keywords FROM alert_rules WHERE isenable = 1"

WARN_ERROR_MESSAGES_SQL = f"""WITH {_RECORDS}
SELECT day, logtype, loginfo FROM rec WHERE logtype IN ('WARN', 'ERROR')"""

KEYWORD_MATCHES_SQL = f"""WITH {_RECORDS}
SELECT day, loginfo, keywords FROM rec JOIN kw ON contains(loginfo, keywords)
WHERE logtype IN ('WARN', 'ERROR') AND loginfo IS NOT NULL"""

DAILY_KEYWORD_COUNTS_SQL = f"""WITH {_RECORDS}
SELECT keywords, count(*) AS key_count, day AS key_day FROM rec JOIN kw
  ON contains(loginfo, keywords)
WHERE logtype IN ('WARN', 'ERROR') AND loginfo IS NOT NULL GROUP BY day, keywords"""

ARCHIVE_LEVEL_COUNTS_SQL = f"""WITH {_RECORDS}
SELECT day, hostname, servicename, logtype, count(*) AS records FROM rec
GROUP BY day, hostname, servicename, logtype"""

ARCHIVE_DAILY_ALERTS_SQL = f"""WITH {_RECORDS}
SELECT day, hostname, servicename,
  count(*) FILTER (WHERE loginfo IS NOT NULL
                   AND EXISTS (SELECT 1 FROM kw WHERE contains(rec.loginfo, kw.keywords)))
  AS alerts
FROM rec WHERE EXISTS (SELECT 1 FROM kw) GROUP BY day, hostname, servicename"""

_EVENT_TIME = r"""CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d(,\d{3})?')
  THEN try_strptime(rpad(replace(replace(t, 'T', ' '), ',', '.'), 23,
                         CASE WHEN length(t) = 19 THEN '.000' ELSE '' END || ' '),
                    '%Y-%m-%d %H:%M:%S.%g') END"""

_TIMED_ALERTS = f"""WITH {_RECORDS},
t AS (SELECT json_extract_string(logjson, '$.hostname') AS hostname,
        json_extract_string(logjson, '$.servicename') AS servicename,
        json_extract_string(logjson, '$.time') AS t, json_extract_string(logjson, '$.loginfo') AS i
      FROM role_log_archive WHERE json_valid(logjson) AND json_type(logjson) = 'OBJECT'),
a AS (SELECT hostname, servicename, {_EVENT_TIME} AS happened FROM t
      WHERE i IS NOT NULL AND EXISTS (SELECT 1 FROM kw WHERE contains(i, kw.keywords)))"""

ALERT_INCIDENTS_SQL = f"""{_TIMED_ALERTS},
g AS (SELECT *, CASE WHEN happened - lag(happened) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM a WHERE happened IS NOT NULL WINDOW w AS (PARTITION BY hostname, servicename ORDER BY happened)),
r AS (SELECT *, sum(begins) OVER (PARTITION BY hostname, servicename ORDER BY happened) AS run FROM g)
SELECT hostname, servicename, min(happened) AS started_at, max(happened) AS ended_at, count(*) AS alerts
FROM r GROUP BY hostname, servicename, run"""

ALERT_CASCADES_SQL = f"""{_TIMED_ALERTS},
s AS (SELECT * FROM a WHERE happened IS NOT NULL AND hostname IS NOT NULL AND servicename IS NOT NULL),
o AS (SELECT DISTINCT servicename FROM s),
f AS (SELECT s.servicename AS service, o.servicename AS next_service, count(*) AS followed
      FROM s JOIN o ON s.servicename <> o.servicename
      WHERE EXISTS (SELECT 1 FROM s x WHERE x.hostname = s.hostname AND x.servicename = o.servicename
                    AND x.happened > s.happened AND x.happened <= s.happened + INTERVAL 10 MINUTE)
      GROUP BY ALL)
SELECT service, next_service, followed, alerts, followed / alerts AS share
FROM f JOIN (SELECT servicename AS service, count(*) AS alerts FROM s GROUP BY ALL) USING (service)"""

LOG_MESSAGE_PATTERNS_SQL = f"""WITH {_RECORDS}
SELECT regexp_replace(string_split(loginfo, chr(10))[1], '[0-9]+', '#', 'g') AS pattern,
  count(*) AS records, count(*) FILTER (WHERE logtype IN ('WARN', 'ERROR')) AS warn_error_records,
  count(DISTINCT hostname) AS hosts, min(day) AS first_day, max(day) AS last_day
FROM rec WHERE loginfo IS NOT NULL GROUP BY 1"""

# Value bytes as text: valid UTF-8 decoded, otherwise each escaped high byte as U+FFFD.
_DECODED = (r"coalesce(try(decode(value)), replace(replace(replace(regexp_replace("
            r"CAST(value AS VARCHAR), '\\x[89A-Fa-f][0-9A-Fa-f]', chr(65533), 'g'), "
            r"'\x22', chr(34)), '\x27', chr(39)), '\x5C', chr(92)))")

_MESSAGES = f"""
m AS (SELECT topic, "partition", "offset", {_DECODED} AS v FROM log_messages
      WHERE value IS NOT NULL),
rec AS (SELECT topic, "partition", "offset",
          json_extract_string(v, '$.hostname') AS hostname,
          json_extract_string(v, '$.servicename') AS servicename,
          json_extract_string(v, '$.time') AS linetimestamp,
          json_extract_string(v, '$.logtype') AS logtype,
          json_extract_string(v, '$.loginfo') AS loginfo
        FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
kw AS (SELECT keywords FROM alert_rules WHERE isenable = 1 AND keywords IS NOT NULL)"""

PARSE_ROLE_LOGS_SQL = f"""WITH {_MESSAGES}
SELECT topic, "partition", "offset", hostname, servicename, linetimestamp, logtype, loginfo
FROM rec"""

STREAM_LEVEL_COUNTS_SQL = f"""WITH {_MESSAGES}
SELECT hostname, servicename, logtype, count(*) AS count FROM rec
GROUP BY hostname, servicename, logtype"""

STREAM_ALERT_COUNTS_SQL = f"""WITH {_MESSAGES}
SELECT hostname, servicename, 'alert' AS logtype,
  count(*) FILTER (WHERE loginfo IS NOT NULL
                   AND EXISTS (SELECT 1 FROM kw WHERE contains(rec.loginfo, kw.keywords)))
  AS count
FROM rec WHERE EXISTS (SELECT 1 FROM kw) GROUP BY hostname, servicename"""

MONITOR_COUNTS_SQL = f"""WITH {_MESSAGES}
SELECT hostname, servicename, logtype, count(*) AS count FROM rec
GROUP BY hostname, servicename, logtype
UNION ALL
SELECT hostname, servicename, 'alert' AS logtype,
  count(*) FILTER (WHERE loginfo IS NOT NULL
                   AND EXISTS (SELECT 1 FROM kw WHERE contains(rec.loginfo, kw.keywords)))
FROM rec WHERE EXISTS (SELECT 1 FROM kw) GROUP BY hostname, servicename"""

_ESCAPED = """regexp_replace(concat_ws('_', coalesce(hostname, 'null'), coalesce(servicename, 'null'),
  coalesce(logtype, 'null')), '([ ,=])', '\\\\\\1', 'g')"""

METRIC_LINES_SQL = f"""WITH {_MESSAGES},
c AS (SELECT hostname, servicename, logtype, count(*) AS n FROM rec
      GROUP BY hostname, servicename, logtype
      UNION ALL
      SELECT hostname, servicename, 'alert', count(*) FILTER (WHERE loginfo IS NOT NULL
        AND EXISTS (SELECT 1 FROM kw WHERE contains(rec.loginfo, kw.keywords)))
      FROM rec WHERE EXISTS (SELECT 1 FROM kw) GROUP BY hostname, servicename)
SELECT concat('logtype_count,host_service_logtype=', {_ESCAPED}, ' count=', CAST(n AS VARCHAR))
  AS line FROM c"""

MESSAGE_COUNT_SQL = "SELECT count(*) AS messages FROM log_messages"

ERROR_RATE_BY_SERVICE_SQL = f"""WITH {_RECORDS}
SELECT day, hostname, servicename, count(*) AS records,
  count(*) FILTER (WHERE logtype IN ('ERROR', 'FATAL')) AS errors,
  count(*) FILTER (WHERE logtype IN ('ERROR', 'FATAL')) / count(*) AS error_rate
FROM rec GROUP BY day, hostname, servicename"""

DECODED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS "timestamp",
  CASE WHEN key IS NULL THEN NULL ELSE {_DECODED.replace('value', 'key')} END AS key,
  CASE WHEN value IS NULL THEN NULL ELSE {_DECODED} END AS value
FROM log_messages"""

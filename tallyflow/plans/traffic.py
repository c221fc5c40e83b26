"""CDN traffic reports from raw access-log lines.

A line is ``domain TAB bytes TAB [yyyy-MM-dd HH:mm:ss] TAB resource``. Lines
are split by the JVM rules (trailing empty fields dropped); a bytes field is
trimmed and read as a 64-bit integer, anything else counting as 0. All jobs
are a text scan, one projection and native aggregates with partial sums, so a
hot domain is pre-aggregated inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tallyflow.functions import (
    field, number_or_default, once_if, parse_long, split_fields, strip_brackets)
from tallyflow.operators.relational import (
    top_k, top_n_per_group, with_global_position, with_running_totals)
from tallyflow.plans.tables import load
from tallyflow.session import scratch_dir
from tallyflow.sinks.files import write_text_lines

_TIME = r"^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\]\z"


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Fields of each line: ``n_fields``, ``domain``, ``bytes_text``, ``bytes`` (0 when
    bad), ``time_text``, ``resource``. A line without fields has the empty domain."""
    split = lines.select(F.col(line_col).alias("line"),
                         split_fields(F.col(line_col), "\t").alias("__f"))
    f = F.col("__f")
    return split.select(
        "line",
        F.size(f).alias("n_fields"),
        F.coalesce(field(f, 1), F.lit("")).alias("domain"),
        field(f, 2).alias("bytes_text"),
        number_or_default(F.coalesce(field(f, 2), F.lit("")), "bigint", 0).alias("bytes"),
        field(f, 3).alias("time_text"),
        field(f, 4).alias("resource"))


def domain_totals(lines: DataFrame) -> DataFrame:
    """Total bytes per domain over every line."""
    return parse_access_lines(lines).groupBy("domain").agg(F.sum("bytes").alias("bytes"))


def domain_traffic(lines: DataFrame) -> DataFrame:
    """Bytes per domain, ranked from least to most traffic (ties by domain)."""
    ranked = with_global_position(domain_totals(lines), [F.asc("bytes"), F.asc("domain")],
                                  "rank")
    return ranked.select("domain", "bytes", F.col("rank").cast("int").alias("rank"))


def top_domains_by_traffic(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` domains with the most bytes (ties by domain)."""
    return top_k(domain_totals(lines), [F.desc("bytes"), F.asc("domain")], k) \
        .select("domain", "bytes", "rank")


def resource_traffic(lines: DataFrame) -> DataFrame:
    """Bytes and line count per (domain, resource) over lines with at least 4 fields.

    A line has a resource exactly when it has 4 fields or more, so the short
    lines form the null-resource group, dropped after aggregating. Keeping the
    condition on the aggregate stops the optimizer from pushing it below the
    parse, which would split every line once more.
    """
    totals = parse_access_lines(lines).groupBy("domain", "resource").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("hits"),
        F.count("resource").alias("__with_resource"))
    return totals.where(F.col("__with_resource") > 0).drop("__with_resource")


def top_resources_per_domain(lines: DataFrame, n: int = 2) -> DataFrame:
    """Per domain, the ``n`` resources with the most summed bytes (ties by resource)."""
    totals = resource_traffic(lines)
    ranked = top_n_per_group(totals, "domain", [F.desc("bytes"), F.asc("resource")], n)
    return ranked.select("domain", "resource", "bytes", "rank")


def logged_time(time_text: Column) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` text in square brackets, null unless it is a valid time.

    It stays text, so its parts are the logged wall-clock values whatever the
    session's time zone.
    """
    inner = strip_brackets(time_text)
    # The pattern fixes the layout, so the cast only has to reject impossible dates and times. It
    # costs less than parsing by a format.
    return F.when(time_text.rlike(_TIME) & inner.try_cast("timestamp_ntz").isNotNull(), inner)


def logged_day_and_hour(time_text: Column) -> tuple[Column, Column]:
    """Day and hour of a ``[yyyy-MM-dd HH:mm:ss]`` field, null unless it is a valid time."""
    at = logged_time(time_text)
    return F.to_date(F.substring(at, 1, 10)), F.substring(at, 12, 2).cast("int")


def domain_daily_traffic(lines: DataFrame) -> DataFrame:
    """Bytes and lines per domain and day of the logged time; lines without a valid
    ``[yyyy-MM-dd HH:mm:ss]`` third field are skipped.

    Lines without a valid time form the null-day group of each domain, dropped
    after aggregating (see :func:`resource_traffic` for why).
    """
    parsed = parse_access_lines(lines)
    day, _ = logged_day_and_hour(F.col("time_text"))
    totals = parsed.withColumn("day", day).groupBy("domain", "day").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("lines"),
        F.count("day").alias("__dated"))
    return totals.where(F.col("__dated") > 0).drop("__dated")


def domain_hourly_traffic(lines: DataFrame) -> DataFrame:
    """Bytes and lines per domain and hour of day (0-23) of the logged time, over lines
    with a valid ``[yyyy-MM-dd HH:mm:ss]`` third field: the daily load profile."""
    parsed = parse_access_lines(lines)
    _, hour = logged_day_and_hour(F.col("time_text"))
    totals = parsed.withColumn("hour", hour).groupBy("domain", "hour").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("lines"),
        F.count("hour").alias("__timed"))
    return totals.where(F.col("__timed") > 0).drop("__timed")


def domain_bandwidth_p95(lines: DataFrame, dropped_percent: int = 5) -> DataFrame:
    """Per domain and month, the five-minute traffic left when the busiest 5 % of slots are dropped.

    Every slot of the month counts, also those without lines, which hold 0 but
    are never made: the figure is found by its place among the others.
    Unreadable bytes are 0. Lines without a valid time form a slot without a
    sum, dropped after aggregating (see :func:`resource_traffic` for why).
    """
    slot = F.concat(F.substring("at", 1, 15),  # the text up to the tens of the minute
                    F.when(F.substring("at", 16, 1) < "5", "0").otherwise("5"))
    slots = parse_access_lines(lines).select("domain", "bytes", logged_time(F.col("time_text")).alias(
        "at")).groupBy("domain", slot.alias("slot")).agg(
            F.sum(F.when(F.col("at").isNotNull(), F.col("bytes"))).alias("bytes"))
    months = slots.where("bytes IS NOT NULL").groupBy(
        "domain", F.substring("slot", 1, 7).alias("month")).agg(
            F.sort_array(F.collect_list("bytes"), asc=False).alias("busiest"))
    days = F.dayofmonth(F.last_day(F.to_date(F.concat("month", F.lit("-01")))))
    place = F.floor(days * 288 * dropped_percent / 100).cast("int")
    above = F.size(F.filter("busiest", lambda b: b > 0))
    below = F.size(F.filter("busiest", lambda b: b < 0))
    silent = days * 288 - F.size("busiest")
    return months.select("domain", "month", F.when(place < above, F.get("busiest", place)).when(
        place < days * 288 - below, F.lit(0)).otherwise(F.get("busiest", place - silent))
        .cast("long").alias("p95_bytes"))


def cache_hot_set(lines: DataFrame, percent: int = 80) -> DataFrame:
    """Per domain, the fewest resources that carry ``percent`` of its bytes, the largest first.

    A resource belongs to them when those before it carry less than that share.
    Ties go by name. Domains without traffic have no row.
    """
    placed = with_running_totals(resource_traffic(lines), "domain", [F.desc("bytes"), F.asc("resource")],
                                 "bytes")
    hot = placed.where((F.col("total") > 0) & (F.col("before") * 100 < F.col("total") * percent))
    return hot.select("domain", "resource", F.col("place").cast("int").alias("rank"), "bytes",
                      (F.col("before") + F.col("bytes")).cast("long").alias("running_bytes"))


def access_line_quality(lines: DataFrame) -> DataFrame:
    """Per domain, how many lines are well-formed and why the others are not.

    ``short`` and ``long`` lines have fewer or more than 4 fields; among
    4-field lines, ``bad_bytes`` have a bytes field that is not a 64-bit
    integer and ``bad_time`` a time that is not a valid ``[yyyy-MM-dd HH:mm:ss]``.
    """
    parsed = parse_access_lines(lines)
    four = F.col("n_fields") == 4
    good_time = logged_day_and_hour(F.col("time_text"))[0].isNotNull()

    def count_if(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))
    return parsed.groupBy("domain").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(four).alias("four_fields"),
        count_if(F.col("n_fields") < 4).alias("short"),
        count_if(F.col("n_fields") > 4).alias("long"),
        count_if(four & parse_long("bytes_text").isNull()).alias("bad_bytes"),
        count_if(four & ~F.coalesce(good_time, F.lit(False))).alias("bad_time"))


def validate_access_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into well-formed four-field records and rejected raw lines.

    Records carry ``domain``, ``bytes`` (null when not an integer), ``time``
    without its brackets and ``resource``.
    """
    return _split_parsed(parse_access_lines(lines))


def _split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    record = F.struct(F.col("domain"), parse_long("bytes_text").alias("bytes"),
                      strip_brackets("time_text").alias("time"), F.col("resource"))
    four = F.col("n_fields") == 4
    valid = parsed.select(once_if(record, lambda _: four).alias("r")).select("r.*")
    rejected = parsed.select(once_if(F.col("line"), lambda _: ~four).alias("line"))
    return valid, rejected


def land_access_lines(lines: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Write valid records as Parquet and rejected lines unchanged as text.

    The input is parsed once and kept (memory, then disk) for the two writes.
    """
    parsed = parse_access_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = _split_parsed(parsed)
        valid.write.parquet(records_path)
        write_text_lines(rejected, quarantine_path)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------- runs over a data folder

def run_domain_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return domain_traffic(load(spark, folder, "access_lines"))


def run_top_domains_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return top_domains_by_traffic(load(spark, folder, "access_lines"))


def run_resource_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return resource_traffic(load(spark, folder, "access_lines"))


def run_top_resources_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    return top_resources_per_domain(load(spark, folder, "access_lines"))


def run_domain_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return domain_daily_traffic(load(spark, folder, "access_lines"))


def run_domain_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return domain_hourly_traffic(load(spark, folder, "access_lines"))


def run_domain_bandwidth_p95(spark: SparkSession, folder: str) -> DataFrame:
    return domain_bandwidth_p95(load(spark, folder, "access_lines"))


def run_cache_hot_set(spark: SparkSession, folder: str) -> DataFrame:
    return cache_hot_set(load(spark, folder, "access_lines"))


def run_access_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    return access_line_quality(load(spark, folder, "access_lines"))


def run_access_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Land valid records and quarantined lines in a scratch folder; return the records."""
    out = scratch_dir(spark, "access-lines")
    land_access_lines(load(spark, folder, "access_lines"), f"{out}/records",
                      f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIELDS = r"""
l AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM access_lines),
f AS (SELECT line, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                   ELSE string_split(s, chr(9)) END AS f FROM l),
p AS (SELECT line, len(f) AS n, coalesce(f[1], '') AS domain,
        regexp_replace(coalesce(f[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b,
        f[3] AS t, f[4] AS resource FROM f),
q AS (SELECT *, coalesce(CASE WHEN regexp_full_match(b, '[+-]?[0-9]+')
                         THEN TRY_CAST(b AS BIGINT) END, 0) AS bytes FROM p)"""

DOMAIN_TRAFFIC_SQL = f"""
WITH {_FIELDS},
d AS (SELECT domain, CAST(sum(bytes) AS BIGINT) AS bytes FROM q GROUP BY domain)
SELECT domain, bytes, CAST(row_number() OVER (ORDER BY bytes, domain) AS INTEGER) AS rank FROM d
"""

TOP_DOMAINS_BY_TRAFFIC_SQL = f"""
WITH {_FIELDS},
d AS (SELECT domain, CAST(sum(bytes) AS BIGINT) AS bytes FROM q GROUP BY domain)
SELECT domain, bytes, CAST(row_number() OVER (ORDER BY bytes DESC, domain) AS INTEGER) AS rank
FROM d ORDER BY bytes DESC, domain LIMIT 10
"""

RESOURCE_TRAFFIC_SQL = f"""
WITH {_FIELDS}
SELECT domain, resource, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS hits
FROM q WHERE n >= 4 GROUP BY domain, resource
"""

TOP_RESOURCES_PER_DOMAIN_SQL = f"""
WITH {_FIELDS},
r AS (SELECT domain, resource, CAST(sum(bytes) AS BIGINT) AS bytes FROM q WHERE n >= 4
      GROUP BY domain, resource),
k AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY bytes DESC, resource) AS rank
      FROM r)
SELECT domain, resource, bytes, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 2
"""

DOMAIN_DAILY_TRAFFIC_SQL = f"""
WITH {_FIELDS},
d AS (SELECT *, CAST(TRY_STRPTIME(t, '[%Y-%m-%d %H:%M:%S]') AS DATE) AS day FROM q
      WHERE n >= 3 AND regexp_full_match(t, '\\[\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\]'))
SELECT domain, day, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS lines FROM d
WHERE day IS NOT NULL GROUP BY domain, day
"""

VALID_ACCESS_RECORDS_SQL = f"""
WITH {_FIELDS}
SELECT domain, CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END
       AS bytes,
       CASE WHEN t LIKE '[%]' AND length(t) >= 2 THEN substr(t, 2, length(t) - 2) ELSE t END
       AS time, resource
FROM q WHERE n = 4
"""

DOMAIN_HOURLY_TRAFFIC_SQL = f"""
WITH {_FIELDS},
d AS (SELECT *, TRY_STRPTIME(t, '[%Y-%m-%d %H:%M:%S]') AS ts FROM q
      WHERE n >= 3 AND regexp_full_match(t, '\\[\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\]'))
SELECT domain, CAST(hour(ts) AS INTEGER) AS hour, CAST(sum(bytes) AS BIGINT) AS bytes,
  count(*) AS lines FROM d WHERE ts IS NOT NULL GROUP BY domain, hour(ts)
"""

ACCESS_LINE_QUALITY_SQL = f"""
WITH {_FIELDS},
k AS (SELECT *, n = 4 AS four,
        coalesce(regexp_full_match(t, '\\[\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\]')
          AND TRY_STRPTIME(t, '[%Y-%m-%d %H:%M:%S]') IS NOT NULL, false) AS good_time,
        CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS parsed
      FROM q)
SELECT domain, count(*) AS lines,
  CAST(sum(CASE WHEN four THEN 1 ELSE 0 END) AS BIGINT) AS four_fields,
  CAST(sum(CASE WHEN n < 4 THEN 1 ELSE 0 END) AS BIGINT) AS short,
  CAST(sum(CASE WHEN n > 4 THEN 1 ELSE 0 END) AS BIGINT) AS long,
  CAST(sum(CASE WHEN four AND parsed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_bytes,
  CAST(sum(CASE WHEN four AND NOT good_time THEN 1 ELSE 0 END) AS BIGINT) AS bad_time
FROM k GROUP BY domain
"""

DOMAIN_BANDWIDTH_P95_SQL = f"""
WITH {_FIELDS},
d AS (SELECT domain, bytes, TRY_STRPTIME(t, '[%Y-%m-%d %H:%M:%S]') AS logged FROM q
      WHERE n >= 3 AND regexp_full_match(t, '\\[\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\]')),
s AS (SELECT domain, time_bucket(INTERVAL 5 MINUTE, logged) AS slot, sum(bytes) AS bytes FROM d
      WHERE logged IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT domain, date_trunc('month', slot) AS month FROM s),
every AS (SELECT domain, month, unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 5 MINUTE))
          AS slot FROM m),
r AS (SELECT domain, month, coalesce(bytes, 0) AS bytes, count(*) OVER (PARTITION BY domain, month)
        AS slots, row_number() OVER (PARTITION BY domain, month ORDER BY coalesce(bytes, 0) DESC)
        AS place FROM every LEFT JOIN s USING (domain, slot))
SELECT domain, strftime(month, '%Y-%m') AS month, CAST(bytes AS BIGINT) AS p95_bytes
FROM r WHERE place = slots * 5 // 100 + 1"""

CACHE_HOT_SET_SQL = f"""
WITH {_FIELDS},
r AS (SELECT domain, resource, CAST(sum(bytes) AS BIGINT) AS bytes FROM q WHERE n >= 4 GROUP BY ALL),
w AS (SELECT *, row_number() OVER o AS rank, sum(bytes) OVER o AS running,
        sum(bytes) OVER (PARTITION BY domain) AS total
      FROM r WINDOW o AS (PARTITION BY domain ORDER BY bytes DESC, resource ROWS UNBOUNDED PRECEDING))
SELECT domain, resource, CAST(rank AS INTEGER) AS rank, bytes, CAST(running AS BIGINT) AS running_bytes
FROM w WHERE total > 0 AND 5 * (running - bytes) < 4 * total"""

"""Reports on requests answered by the edge servers.

A request can be delivered more than once, as rows that are equal in every
column. Reports first cut each row down to the columns that they need and drop
the copies, so little is shuffled and a busy domain's requests are spread by
their ids; then they add up per domain, in part before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions import cell
from tallyflow.plans.tables import load


def distinct_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """The ``columns`` of each request, once, however often it was delivered."""
    return requests.select("request_id", *columns).distinct().drop("request_id")


def domain_error_report(requests: DataFrame) -> DataFrame:
    """Per domain and UTC day: requests, those with a 4xx and a 5xx status, and their joint share.

    A missing or any other status counts as a request without an error.
    """
    # The UTC day, in any session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    kind = F.when(F.col("status").between(400, 499), 4).when(F.col("status").between(500, 599), 5)
    counts = distinct_requests(requests, "domain", day.alias("day"), kind.alias("kind")).groupBy(
        "domain", "day").agg(F.count("*").alias("requests"),
                             F.count_if(F.col("kind") == 4).alias("client_errors"),
                             F.count_if(F.col("kind") == 5).alias("server_errors"))
    return counts.withColumn("error_share", (F.col("client_errors") + F.col("server_errors"))
                             / F.col("requests"))


def domain_client_report(requests: DataFrame) -> DataFrame:
    """Per domain: requests, different clients, and the client with most requests and its number.

    Requests without a client count, but are no client's; without any client
    the top one is null, with 0 requests. Ties go to the smaller address.
    """
    per_client = distinct_requests(requests, "domain", "client_ip").groupBy(
        "domain", "client_ip").agg(F.count("*").alias("n"))
    known = F.col("client_ip").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), F.col("client_ip"))))
    return per_client.groupBy("domain").agg(
        F.sum("n").alias("requests"), F.count("client_ip").alias("clients"), top.alias("top")).select(
        "domain", "requests", "clients", F.col("top.client_ip").alias("top_client"),
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_client_requests"))


def request_rate_peaks(requests: DataFrame, span_seconds: int = 300) -> DataFrame:
    """Per client, all its requests, and the most within one span of time with its earliest start.

    A span can begin at any request. Requests of one instant are counted first.
    Then each client's time is cut into slices of a few spans, which are looked
    through on their own with the next slice's first span at hand. So the
    busiest client is spread over as many tasks as its time has slices.
    """
    span = span_seconds * 1_000_000
    instants = distinct_requests(requests.where("client_ip IS NOT NULL"), "client_ip", "requested_at") \
        .groupBy("client_ip", F.unix_micros("requested_at").alias("at")).agg(F.count("*").alias("n"))
    own, before = cell(F.col("at"), 4 * span), cell(F.col("at") - span, 4 * span)
    sliced = instants.select("*", own.alias("own"), F.explode(F.array_distinct(F.array(own, before)))
                             .alias("slice"))
    ahead = Window.partitionBy("client_ip", "slice").orderBy("at").rangeBetween(0, span - 1)
    counted = sliced.withColumn("within", F.sum("n").over(ahead)).where("own = slice")
    peak = F.max(F.struct("within", (-F.col("at")).alias("earlier"))).alias("peak")
    return counted.groupBy("client_ip").agg(F.sum("n").alias("requests"), peak).select(
        "client_ip", "requests", F.col("peak.within").alias("peak_requests"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_start"))


# ---------------------------------------------------------------- runs over a data folder

def run_domain_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return domain_error_report(load(spark, folder, "edge_requests"))


def run_domain_client_report(spark: SparkSession, folder: str) -> DataFrame:
    return domain_client_report(load(spark, folder, "edge_requests"))


def run_request_rate_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return request_rate_peaks(load(spark, folder, "edge_requests"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DOMAIN_ERROR_REPORT_SQL = """
WITH r AS (SELECT DISTINCT request_id, domain, CAST(timezone('UTC', requested_at) AS DATE) AS day,
             status FROM edge_requests)
SELECT domain, day, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_share
FROM r GROUP BY domain, day"""

DOMAIN_CLIENT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT request_id, domain, client_ip FROM edge_requests),
c AS (SELECT domain, client_ip, count(*) AS n, row_number() OVER (
        PARTITION BY domain ORDER BY client_ip IS NULL, count(*) DESC, client_ip) AS place
      FROM r GROUP BY domain, client_ip)
SELECT domain, CAST(sum(n) AS BIGINT) AS requests, count(client_ip) AS clients,
  max(client_ip) FILTER (WHERE place = 1) AS top_client,
  coalesce(max(n) FILTER (WHERE place = 1 AND client_ip IS NOT NULL), 0) AS top_client_requests
FROM c GROUP BY domain"""

REQUEST_RATE_PEAKS_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_ip, timezone('UTC', requested_at) AS t
           FROM edge_requests WHERE client_ip IS NOT NULL),
c AS (SELECT client_ip, t, count(*) OVER (PARTITION BY client_ip ORDER BY t
        RANGE BETWEEN CURRENT ROW AND INTERVAL 299999999 MICROSECOND FOLLOWING) AS n FROM r),
p AS (SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY n DESC, t) AS place,
        count(*) OVER (PARTITION BY client_ip) AS requests FROM c)
SELECT client_ip, requests, n AS peak_requests, t AS peak_start FROM p WHERE place = 1"""

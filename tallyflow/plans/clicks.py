"""Product-click analytics: star join of clicks with city and product dimensions.

The click table is the fact table; ``city_info`` and ``product_info`` are small
dimensions. The joins are plain equi-joins: Spark broadcasts a dimension when
its estimated size is under the broadcast threshold and falls back to a
sort-merge join otherwise, so no dimension is broadcast unchecked. Every count
is a native aggregate with a partial (map-side) step, so a hot city, product
or user is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions import event_time
from tallyflow.operators.relational import (
    cogroup, list_per_key, salted_count, top_k, top_n_per_group,
    with_known_size)
from tallyflow.plans.tables import load
from tallyflow.sources.files import read_table
from tallyflow.sources.jdbc import read_jdbc

CLICK_COLUMNS = ("user_id", "session_id", "action_time", "city_id", "product_id", "create_day")


def _inputs(spark: SparkSession, folder: str):
    return (load(spark, folder, "user_click"), load(spark, folder, "city_info"),
            load(spark, folder, "product_info"))


# ---------------------------------------------------------------- star join

def enrich_clicks(clicks: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks with their city name, area and product name; unmatched clicks drop out."""
    return (clicks.join(cities.select("city_id", "city_name", "area"), "city_id")
            .join(products.select("product_id", "product_name"), "product_id")
            .select("user_id", "session_id", "action_time", "city_id", "city_name", "area",
                    "product_id", "product_name", "create_day"))


def unmatched_clicks(clicks: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks the star join drops, with ``missing`` = ``city``, ``product`` or ``both``."""
    c = cities.select("city_id", F.lit(True).alias("__city"))
    p = products.select("product_id", F.lit(True).alias("__product"))
    flagged = clicks.join(c, "city_id", "left").join(p, "product_id", "left")
    no_city, no_product = F.col("__city").isNull(), F.col("__product").isNull()
    missing = (F.when(no_city & no_product, "both").when(no_city, "city")
               .when(no_product, "product"))
    return (flagged.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select(*CLICK_COLUMNS, "missing"))


# ---------------------------------------------------------------- rankings

def area_product_counts(clicks: DataFrame, cities: DataFrame, products: DataFrame,
                        extra_keys: Sequence[str] = ()) -> DataFrame:
    """Clicks per (area, product name), optionally also per ``extra_keys`` of the click."""
    joined = (clicks.select("city_id", "product_id", *extra_keys)
              .join(cities.select("city_id", "area"), "city_id")
              .join(products.select("product_id", "product_name"), "product_id"))
    return joined.groupBy(*extra_keys, "area", "product_name") \
        .agg(F.count(F.lit(1)).alias("click_num"))


def top_products_by_area(clicks: DataFrame, cities: DataFrame, products: DataFrame,
                         n: int = 3) -> DataFrame:
    """The ``n`` most-clicked product names per area (ties by name), with ``rank``.

    Names are grouped as stored, so different ids sharing a name merge.
    """
    counts = area_product_counts(clicks, cities, products)
    ranked = top_n_per_group(counts, "area", [F.desc("click_num"), F.asc("product_name")], n)
    return ranked.select("area", "product_name", "click_num", "rank")


def daily_top_products_by_area(clicks: DataFrame, cities: DataFrame, products: DataFrame,
                               n: int = 3, days: Sequence[str] | None = None) -> DataFrame:
    """:func:`top_products_by_area` for each ``create_day`` (or only ``days``)."""
    if days is not None:
        clicks = clicks.where(F.col("create_day").isin(list(days)))
    counts = area_product_counts(clicks, cities, products, extra_keys=["create_day"])
    ranked = top_n_per_group(counts, ["create_day", "area"],
                             [F.desc("click_num"), F.asc("product_name")], n)
    return ranked.select("create_day", "area", "product_name", "click_num", "rank")


def salted_area_product_counts(clicks: DataFrame, cities: DataFrame, products: DataFrame,
                               salts: int = 9) -> DataFrame:
    """Clicks per (area, product name) counted through ``salts`` hash buckets.

    Each joined row gets a bucket from its own click values, counts are taken
    per (area, name, bucket) and summed per (area, name): a hot pair is spread
    over ``salts`` groups in the first aggregation. Equal to the plain count.
    """
    joined = (clicks.join(cities.select("city_id", "area"), "city_id")
              .join(products.select("product_id", "product_name"), "product_id"))
    return salted_count(joined, ["area", "product_name"], salts, row_key=CLICK_COLUMNS,
                        out="click_num")


def top_clicked_products(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product ids with the most clicks (ties by id), catalog or not."""
    counts = (clicks.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    return top_k(counts, [F.desc("clicks"), F.asc("product_id")], k) \
        .select("product_id", "clicks", "rank")


def city_product_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (city_id, product_id), null ids forming groups of their own."""
    return clicks.groupBy("city_id", "product_id").agg(F.count(F.lit(1)).alias("clicks"))


# ---------------------------------------------------------------- outer joins and lists

def product_click_totals(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog product with its click count, plus clicked ids missing from it."""
    counts = (clicks.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("__clicks")))
    joined = products.select("product_id", "product_name").join(counts, "product_id", "full")
    return joined.select("product_id", "product_name",
                         F.coalesce("__clicks", F.lit(0)).alias("clicks"))


def product_click_cogroup(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id of either side: its catalog names and the cities of its clicks."""
    return cogroup(products, clicks, "product_id", "product_name", "city_id",
                   "names", "cities", a_nulls=True, b_nulls=True)


def area_product_grid(clicks: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Click counts for every (area, product id) pair, zero where there were none.

    The result is products times distinct areas by definition.
    """
    grid = products.select("product_id").crossJoin(cities.select("area").distinct())
    counts = (clicks.select("city_id", "product_id")
              .join(cities.select("city_id", "area"), "city_id")
              .groupBy("area", "product_id").agg(F.count(F.lit(1)).alias("__clicks")))
    joined = grid.join(counts, (grid["product_id"] == counts["product_id"])
                       & grid["area"].eqNullSafe(counts["area"]), "left")
    return joined.select(grid["area"], grid["product_id"],
                         F.coalesce(counts["__clicks"], F.lit(0)).alias("clicks"))


def user_visit_sets(clicks: DataFrame) -> DataFrame:
    """Per known user, the sorted distinct (day, product id) pairs visited."""
    visits = (clicks.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
              .select("user_id", F.col("create_day").alias("day"), "product_id").distinct())
    return visits.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "product_id"))).alias("visits"))


def session_product_lists(clicks: DataFrame) -> DataFrame:
    """Per session, every clicked product id, repeats kept, nulls first."""
    return list_per_key(clicks, ["session_id"], "product_id", "product_ids", nulls_kept=True)


def like_prefix(prefix: str) -> str:
    """A ``LIKE`` pattern matching text that starts with ``prefix`` literally."""
    escaped = prefix.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped + "%"


def products_name_like(products: DataFrame, prefix: str = "Lo") -> DataFrame:
    """Catalog products whose name starts with ``prefix`` (case-sensitive ``LIKE``)."""
    return products.where(F.col("product_name").like(like_prefix(prefix))) \
        .select("product_id", "product_name", "extend_info")


def session_durations(clicks: DataFrame) -> DataFrame:
    """Per session: clicks, clicks with a readable time, first and last action and the
    seconds between them.

    ``action_time`` is ``yyyy-MM-dd HH:mm:ss`` with ``-`` or ``/`` between date
    parts; the times are normalised to ``-`` and, being fixed-width, their text
    order is their time order. Durations are computed in UTC.
    """
    text = F.regexp_replace("action_time", "/", "-")
    timed = clicks.select("session_id", text.alias("__text"), event_time(text).alias("__ts"))
    per_session = timed.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("__ts").alias("timed_clicks"),
        F.min(F.when(F.col("__ts").isNotNull(), F.col("__text"))).alias("first_action"),
        F.max(F.when(F.col("__ts").isNotNull(), F.col("__text"))).alias("last_action"),
        (F.max("__ts").cast("long") - F.min("__ts").cast("long")).alias("duration_seconds"))
    return per_session


def late_click_share(clicks: DataFrame) -> DataFrame:
    """Per landing day, clicks and the share whose own action day is earlier.

    ``action_time`` is ``yyyy-MM-dd HH:mm:ss`` (``/`` also accepted between
    date parts); clicks without a readable time are counted but never late.
    """
    text = F.regexp_replace("action_time", "/", "-")
    acted = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
                   & event_time(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))
    landed = F.try_to_date(F.col("create_day"), "yyyy-MM-dd")
    late = F.coalesce((acted < landed).cast("long"), F.lit(0))
    counts = clicks.groupBy("create_day").agg(F.count(F.lit(1)).alias("clicks"),
                                              F.sum(late).alias("late_clicks"))
    return counts.withColumn("late_share", F.col("late_clicks") / F.col("clicks"))


def also_clicked_products(clicks: DataFrame, n: int = 5, block: int = 1000) -> DataFrame:
    """For each product, the ``n`` others clicked in the same session most often (ties by id).

    ``sessions`` is the number of sessions with both products. A session of
    more than ``block`` clicks is dealt into blocks of products, and its pairs
    of blocks into groups of their own: no task holds a whole large session,
    and ordinary sessions are one group.
    """
    clicks = clicks.where("product_id IS NOT NULL").select("session_id", "product_id")
    large = clicks.groupBy("session_id").agg(
        F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    mine = F.pmod(F.xxhash64("product_id"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = clicks.join(large, "session_id", "left").select(
        "session_id", "product_id", mine.alias("mine"),
        F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")

    def products_of(side: str) -> Column:
        return F.collect_set(F.when(F.col("mine") == F.col(side), F.col("product_id"))).alias(side)
    groups = dealt.select("*", low.alias("low"), high.alias("high")).groupBy(
        "session_id", F.col("low").alias("i"), F.col("high").alias("j")).agg(
            products_of("low"), products_of("high"))
    pairs = groups.select("i", "j", F.explode("low").alias("p"), "high").select(
        "i", "j", "p", F.explode("high").alias("q")).where("i < j OR p < q")
    counts = pairs.groupBy(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).agg(
        F.count("*").alias("sessions"))
    both = counts.select(
        F.explode(F.array(F.struct(F.col("p").alias("product_id"), F.col("q").alias("also_product_id")),
                          F.struct(F.col("q").alias("product_id"), F.col("p").alias("also_product_id"))))
        .alias("pair"), "sessions").select("pair.*", "sessions")
    return top_n_per_group(both, "product_id", [F.desc("sessions"), F.asc("also_product_id")], n) \
        .select("product_id", "rank", "also_product_id", "sessions")


def user_retention(clicks: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active so many days later, and their share.

    Users without an id and rows without a valid ``create_day`` are left out.
    """
    day = F.when(F.col("create_day").rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                 F.try_to_date("create_day", "yyyy-MM-dd"))
    # A user has at most one element for each calendar day.
    users = clicks.where("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set(day).alias("days"))
    active = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day")) \
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later")).agg(
            F.count("*").alias("users"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention", F.col("users") / F.col("cohort_size"))


def personal_recommendations(clicks: DataFrame, n: int = 10, similar: int = 50,
                             task_clicks: int = 20_000) -> DataFrame:
    """For each known user, up to ``n`` products not clicked yet, the likeliest first.

    A product scores by the products that the user did click: for each one, the
    share of its sessions with any of its ``similar`` closest products that also
    held this one. So products that are clicked with everything don't crowd out
    those that go with this user's.

    The users' products are dealt to tasks by user, about ``task_clicks`` clicks
    to each. While the table of similar products is small enough to broadcast,
    all candidates of a user arise and are ranked in that task, and none are shuffled.
    """
    near = also_clicked_products(clicks, similar)
    share = F.col("sessions") / F.sum("sessions").over(Window.partitionBy("product_id"))
    near = with_known_size(near.select("product_id", "also_product_id", share.alias("share")))
    # Each product also leads to itself, which marks the user's own among the candidates.
    itself = near.select("product_id", F.col("product_id").alias("also_product_id"),
                         F.lit(None).cast("double").alias("share")).distinct()
    near = with_known_size(near.unionByName(itself))
    tasks = max(1, -(-clicks.count() // task_clicks))
    mine = clicks.where("user_id IS NOT NULL AND product_id IS NOT NULL").select(
        "user_id", "product_id").distinct().repartition(tasks, "user_id")
    scores = mine.join(near, "product_id").groupBy("user_id", F.col("also_product_id").alias("product_id")) \
        .agg(F.round(F.sum("share"), 9).alias("score"),
             F.max(F.col("also_product_id") == F.col("product_id")).alias("own")).where("NOT own")
    return top_n_per_group(scores, "user_id", [F.desc("score"), F.asc("product_id")], n).select(
        "user_id", "rank", "product_id", "score")


# ---------------------------------------------------------------- runs over a data folder

def top_products_from_sources(spark: SparkSession, clicks_table: str, db_url: str,
                              city_table: str = "city_info",
                              product_table: str = "product_info", user: str | None = None,
                              password: str | None = None, driver: str | None = None,
                              days: Sequence[str] | None = None, n: int = 3) -> DataFrame:
    """The flagship report from its production sources: clicks from the catalog table
    (only ``days`` when given, by partition pruning), the two dimensions over JDBC.

    Spark cannot estimate the size of a JDBC table, so each dimension is kept
    and counted first; the broadcast threshold then decides how it is joined.
    """
    clicks = read_table(spark, clicks_table, days, day_col="create_day")
    cities = read_jdbc(spark, db_url, city_table, user, password, driver=driver)
    products = read_jdbc(spark, db_url, product_table, user, password,
                         partition_column="product_id", num_partitions=4, driver=driver)
    return top_products_by_area(clicks, with_known_size(cities), with_known_size(products), n)


def run_top_products_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_area(*_inputs(spark, folder))


def run_daily_top_products_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return daily_top_products_by_area(*_inputs(spark, folder))


def run_salted_area_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return salted_area_product_counts(*_inputs(spark, folder))


def run_enrich_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_clicks(*_inputs(spark, folder))


def run_unmatched_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_clicks(*_inputs(spark, folder))


def run_area_product_grid(spark: SparkSession, folder: str) -> DataFrame:
    return area_product_grid(*_inputs(spark, folder))


def run_product_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    return product_click_totals(load(spark, folder, "user_click"),
                                load(spark, folder, "product_info"))


def run_product_click_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    return product_click_cogroup(load(spark, folder, "user_click"),
                                 load(spark, folder, "product_info"))


def run_user_visit_sets(spark: SparkSession, folder: str) -> DataFrame:
    return user_visit_sets(load(spark, folder, "user_click"))


def run_session_product_lists(spark: SparkSession, folder: str) -> DataFrame:
    return session_product_lists(load(spark, folder, "user_click"))


def run_top_clicked_products(spark: SparkSession, folder: str) -> DataFrame:
    return top_clicked_products(load(spark, folder, "user_click"))


def run_city_product_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    return city_product_click_counts(load(spark, folder, "user_click"))


def run_session_durations(spark: SparkSession, folder: str) -> DataFrame:
    return session_durations(load(spark, folder, "user_click"))


def run_late_click_share(spark: SparkSession, folder: str) -> DataFrame:
    return late_click_share(load(spark, folder, "user_click"))


def run_also_clicked_products(spark: SparkSession, folder: str) -> DataFrame:
    return also_clicked_products(load(spark, folder, "user_click"))


def run_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return user_retention(load(spark, folder, "user_click"))


def run_personal_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return personal_recommendations(load(spark, folder, "user_click"))


def run_products_name_like(spark: SparkSession, folder: str) -> DataFrame:
    return products_name_like(load(spark, folder, "product_info"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_JOINED = """
  SELECT c.*, ci.area, ci.city_name, p.product_name
  FROM user_click c JOIN city_info ci ON c.city_id = ci.city_id
  JOIN product_info p ON c.product_id = p.product_id"""

TOP_PRODUCTS_BY_AREA_SQL = f"""
WITH j AS ({_JOINED}),
g AS (SELECT area, product_name, count(*) AS click_num FROM j GROUP BY area, product_name),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_num DESC, product_name)
      AS rank FROM g)
SELECT area, product_name, click_num, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
"""

DAILY_TOP_PRODUCTS_BY_AREA_SQL = f"""
WITH j AS ({_JOINED}),
g AS (SELECT create_day, area, product_name, count(*) AS click_num FROM j
      GROUP BY create_day, area, product_name),
r AS (SELECT *, row_number() OVER (PARTITION BY create_day, area
      ORDER BY click_num DESC, product_name) AS rank FROM g)
SELECT create_day, area, product_name, click_num, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 3
"""

AREA_PRODUCT_CLICKS_SQL = f"""
WITH j AS ({_JOINED})
SELECT area, product_name, count(*) AS click_num FROM j GROUP BY area, product_name
"""

ENRICHED_CLICKS_SQL = f"""
WITH j AS ({_JOINED})
SELECT user_id, session_id, action_time, city_id, city_name, area, product_id, product_name,
       create_day FROM j
"""

UNMATCHED_CLICKS_SQL = """
SELECT c.user_id, c.session_id, c.action_time, c.city_id, c.product_id, c.create_day,
  CASE WHEN ci.city_id IS NULL AND p.product_id IS NULL THEN 'both'
       WHEN ci.city_id IS NULL THEN 'city' ELSE 'product' END AS missing
FROM user_click c LEFT JOIN city_info ci ON c.city_id = ci.city_id
LEFT JOIN product_info p ON c.product_id = p.product_id
WHERE ci.city_id IS NULL OR p.product_id IS NULL
"""

PRODUCT_CLICK_TOTALS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM user_click WHERE product_id IS NOT NULL
           GROUP BY product_id)
SELECT coalesce(p.product_id, c.product_id) AS product_id, p.product_name,
       coalesce(c.n, 0) AS clicks
FROM product_info p FULL JOIN c ON p.product_id = c.product_id
"""

PRODUCT_CLICK_COGROUP_SQL = """
WITH k AS (SELECT product_id FROM product_info UNION SELECT product_id FROM user_click),
n AS (SELECT product_id, list(product_name ORDER BY product_name) AS names FROM product_info
      GROUP BY product_id),
c AS (SELECT product_id, list(city_id ORDER BY city_id NULLS FIRST) AS cities FROM user_click
      GROUP BY product_id)
SELECT k.product_id, coalesce(n.names, []) AS names, coalesce(c.cities, []) AS cities
FROM k LEFT JOIN n ON k.product_id IS NOT DISTINCT FROM n.product_id
LEFT JOIN c ON k.product_id IS NOT DISTINCT FROM c.product_id
"""

AREA_PRODUCT_GRID_SQL = """
WITH a AS (SELECT DISTINCT area FROM city_info),
c AS (SELECT ci.area, u.product_id, count(*) AS n FROM user_click u
      JOIN city_info ci ON u.city_id = ci.city_id GROUP BY ci.area, u.product_id)
SELECT a.area, p.product_id, coalesce(c.n, 0) AS clicks
FROM a CROSS JOIN product_info p
LEFT JOIN c ON a.area IS NOT DISTINCT FROM c.area AND p.product_id = c.product_id
"""

USER_VISIT_SETS_SQL = """
WITH d AS (SELECT DISTINCT user_id, create_day AS day, product_id FROM user_click
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, list({'day': day, 'product_id': product_id} ORDER BY day, product_id) AS visits
FROM d GROUP BY user_id
"""

SESSION_PRODUCT_LISTS_SQL = """
SELECT session_id, list(product_id ORDER BY product_id NULLS FIRST) AS product_ids
FROM user_click GROUP BY session_id
"""

TOP_CLICKED_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS clicks FROM user_click WHERE product_id IS NOT NULL
           GROUP BY product_id)
SELECT product_id, clicks, CAST(row_number() OVER (ORDER BY clicks DESC, product_id) AS INTEGER)
       AS rank FROM c ORDER BY clicks DESC, product_id LIMIT 10
"""

CITY_PRODUCT_CLICK_COUNTS_SQL = """
SELECT city_id, product_id, count(*) AS clicks FROM user_click GROUP BY city_id, product_id
"""

PRODUCTS_NAME_LIKE_SQL = """
SELECT product_id, product_name, extend_info FROM product_info
WHERE starts_with(product_name, 'Lo')
"""

LATE_CLICK_SHARE_SQL = r"""
WITH t AS (SELECT create_day, replace(action_time, '/', '-') AS a FROM user_click),
d AS (SELECT create_day, CASE WHEN regexp_full_match(a, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN CAST(try_strptime(a, '%Y-%m-%d %H:%M:%S') AS DATE) END AS acted,
        CAST(try_strptime(create_day, '%Y-%m-%d') AS DATE) AS landed FROM t)
SELECT create_day, count(*) AS clicks,
  CAST(coalesce(sum(CASE WHEN acted < landed THEN 1 ELSE 0 END), 0) AS BIGINT) AS late_clicks,
  coalesce(sum(CASE WHEN acted < landed THEN 1 ELSE 0 END), 0) / count(*) AS late_share
FROM d GROUP BY create_day"""

SESSION_DURATIONS_SQL = r"""
WITH t AS (SELECT session_id, replace(action_time, '/', '-') AS a FROM user_click),
n AS (SELECT session_id, CASE WHEN regexp_full_match(a, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_strptime(a, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN a END AS a FROM t)
SELECT session_id, count(*) AS clicks, count(a) AS timed_clicks, min(a) AS first_action,
  max(a) AS last_action,
  CAST(epoch(strptime(max(a), '%Y-%m-%d %H:%M:%S')) - epoch(strptime(min(a), '%Y-%m-%d %H:%M:%S'))
       AS BIGINT) AS duration_seconds
FROM n GROUP BY session_id"""

ALSO_CLICKED_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT session_id, product_id FROM user_click WHERE product_id IS NOT NULL),
c AS (SELECT x.product_id, y.product_id AS also_product_id, count(*) AS sessions
      FROM s x JOIN s y ON x.session_id = y.session_id AND x.product_id <> y.product_id
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY sessions DESC, also_product_id) AS rank FROM c)
SELECT product_id, CAST(rank AS INTEGER) AS rank, also_product_id, sessions FROM r WHERE rank <= 5"""

USER_RETENTION_SQL = r"""
WITH d AS (SELECT DISTINCT user_id, CAST(try_strptime(create_day, '%Y-%m-%d') AS DATE) AS day
           FROM user_click WHERE user_id IS NOT NULL AND regexp_full_match(create_day, '\d{4}-\d{2}-\d{2}')),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM d WHERE day IS NOT NULL),
u AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS users
      FROM f GROUP BY ALL),
s AS (SELECT *, first_value(users) OVER (PARTITION BY cohort_day ORDER BY days_later) AS cohort_size FROM u)
SELECT *, users / cohort_size AS retention FROM s"""

"""Public-tender analysis: bid and award lines, and the co-bidder signal.

A raw line is ``lot TAB company[ TAB amount]``. Cleaning keeps distinct raw
lines longer than 10 characters and takes the first two fields. The co-bidder
job pairs each award with the bids of the same lot; it first counts identical
(lot, company) pairs on each side, so the join sees one row per distinct pair
and multiplies counts instead of rows, and adaptive execution splits a hot lot
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import field, field_or_empty, parse_double, split_fields
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.relational import list_per_key, top_k
from tallyflow.plans.tables import load
from tallyflow.session import InterimTables

# Company codes this short are junk (``-``, ``NA``, ``0``) and take no part in pairs.
MIN_CODE_LENGTH = 6


def clean_tender_pairs(lines: DataFrame, line_col: str = "line", min_length: int = 11,
                       ) -> DataFrame:
    """(lot, company) from each distinct raw line of at least ``min_length`` characters.

    A field that the line does not have is ``""``.
    """
    distinct = lines.select(F.col(line_col).alias("line")).distinct() \
        .where(F.length("line") >= min_length)
    f = split_fields(F.col("line"), "\t")
    return distinct.select(field_or_empty(f, 1).alias("lot"), field_or_empty(f, 2).alias("company"))


def _pair_counts(bids: DataFrame, awards: DataFrame) -> DataFrame:
    long_code = F.length("company") >= MIN_CODE_LENGTH
    b = (bids.where(long_code).groupBy("lot", "company")
         .agg(F.count(F.lit(1)).alias("__nb")).withColumnRenamed("company", "bidder"))
    a = (awards.where(long_code).groupBy("lot", "company")
         .agg(F.count(F.lit(1)).alias("__na")).withColumnRenamed("company", "winner"))
    joined = a.join(b, "lot").where(F.col("winner") != F.col("bidder"))
    return joined.groupBy("winner", "bidder").agg(
        F.sum(F.col("__na") * F.col("__nb")).alias("pair_count"))


def cobidder_pairs(bids: DataFrame, awards: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed (winner, bidder) pairs meeting most often in the same lot.

    Inputs are clean pairs; each award-bid combination of a lot counts once.
    """
    counts = _pair_counts(bids, awards)
    return top_k(counts, [F.desc("pair_count"), F.asc("winner"), F.asc("bidder")], k) \
        .select("winner", "bidder", "pair_count", "rank")


def repeat_cobidder_pairs(bids: DataFrame, awards: DataFrame, min_count: int = 2) -> DataFrame:
    """All directed (winner, bidder) pairs whose count is at least ``min_count``."""
    return _pair_counts(bids, awards).where(F.col("pair_count") >= min_count)


def bidding_rings(bids: DataFrame, awards: DataFrame, min_count: int = 2) -> DataFrame:
    """Companies that win against each other in turn, with the ring that they belong to.

    Two companies are linked when each has at least ``min_count`` times won a
    lot in which the other bid. A ring is all companies that links connect,
    named after its smallest company code; ``partners`` counts a company's own
    links. Companies without links have no row.
    """
    pairs = repeat_cobidder_pairs(bids, awards, min_count).select(
        F.least("winner", "bidder").alias("a"), F.greatest("winner", "bidder").alias("b"))
    tables = InterimTables(bids.sparkSession, "rings")
    # A directed pair occurs once, so a link is what two directed pairs fall on.
    links = tables.save("links", pairs.groupBy("a", "b").count().where("count = 2").drop("count"))
    partners = links.select(F.explode(F.array("a", "b")).alias("company")).groupBy("company").agg(
        F.count("*").alias("partners"))
    rings = tables.save("rings", connected_components(links).select(
        F.col("node").alias("company"), F.col("component").alias("ring")))
    sizes = rings.groupBy("ring").agg(F.count("*").alias("ring_size"))
    return rings.join(sizes, "ring").join(partners, "company").select(
        "company", "ring", "ring_size", "partners")


def cover_bidders(bids: DataFrame, awards: DataFrame) -> DataFrame:
    """Per company: lots that it bid in, won and lost, and who won most of those it lost.

    A lot counts as lost if only others won it; lots that nobody won are neither.
    Who often bids, never wins and loses to one company may only give it cover.
    """
    bid = bids.where(F.length("company") >= MIN_CODE_LENGTH).select("lot", "company").distinct()
    won = awards.where(F.length("company") >= MIN_CODE_LENGTH).select(
        "lot", F.col("company").alias("winner")).distinct()
    own = won.withColumnRenamed("winner", "company").withColumn("own", F.lit(True))
    # Besides its winners, a lot has one row without a winner, on which each of its bids counts once.
    closed = won.select("lot").distinct().withColumn("winner", F.lit(None).cast("string"))
    awarded = won.unionByName(closed).withColumnRenamed("lot", "closed")
    # One join by lot serves all counts, so the bids travel by lot only once.
    results = bid.join(own, ["lot", "company"], "left").join(
        awarded, (F.col("lot") == F.col("closed")) & (F.col("own").isNull() | F.col("winner").isNull()), "left")
    lots = results.groupBy("company", "winner").agg(
        F.count("*").alias("n"), F.count("own").alias("own"), F.count("closed").alias("closed"))
    each_bid = F.col("winner").isNull()
    # The smallest of (-count, code): most lots first, then the smaller code.
    main = F.when(~each_bid, F.struct((-F.col("n")).alias("less"), "winner"))
    return lots.groupBy("company").agg(
        F.sum(F.when(each_bid, F.col("n"))).alias("lots_bid"), F.sum("own").alias("lots_won"),
        F.sum(F.when(each_bid, F.col("closed") - F.col("own"))).alias("lots_lost"),
        F.min(main).alias("main")).select(
            "company", "lots_bid", "lots_won", "lots_lost", F.col("main.winner").alias("main_winner"),
            F.coalesce(-F.col("main.less"), F.lit(0)).alias("lots_lost_to_main"))


def lot_ring_activity(bids: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per lot, how many different companies of the ``company`` column of ``watchlist`` bid.

    Every lot has a row, also with 0. Codes are compared exactly; codes too
    short to be a company's are ignored.
    """
    watched = watchlist.select(F.col("company").alias("watched")).where(
        F.length("watched") >= MIN_CODE_LENGTH).distinct()
    hits = bids.join(watched, bids["company"] == watched["watched"], "left")
    return hits.groupBy("lot").agg(F.count_distinct("watched").alias("watched_bidders"))


def lot_bidder_lists(bids: DataFrame) -> DataFrame:
    """Each lot with the sorted list of all its bidders, repeats kept."""
    return list_per_key(bids, ["lot"], "company", "bidders", nulls_kept=False)


def losing_bid_pairs(bids: DataFrame, awards: DataFrame) -> DataFrame:
    """Bid pairs with no equal award pair, repeats kept."""
    return bids.join(awards.select("lot", "company").distinct(), ["lot", "company"], "left_anti")


def winning_bid_pairs(bids: DataFrame, awards: DataFrame) -> DataFrame:
    """Distinct pairs present both as a bid and as an award."""
    return bids.intersect(awards)


def tender_companies(bids: DataFrame, awards: DataFrame) -> DataFrame:
    """Distinct companies with codes of at least 6 characters, with bid and award counts."""
    tagged = (bids.select("company", F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(awards.select("company", F.lit(0).alias("b"), F.lit(1).alias("a"))))
    return (tagged.where(F.length("company") >= MIN_CODE_LENGTH).groupBy("company")
            .agg(F.sum("b").cast("bigint").alias("bids"),
                 F.sum("a").cast("bigint").alias("awards")))


def tender_pairs_union(bids: DataFrame, awards: DataFrame) -> DataFrame:
    """All clean bid and award pairs, tagged ``bid`` or ``award``."""
    return (bids.select("lot", "company", F.lit("bid").alias("source"))
            .unionByName(awards.select("lot", "company", F.lit("award").alias("source"))))


def awards_without_bids(bids: DataFrame, awards: DataFrame) -> DataFrame:
    """Award pairs whose lot has no bid at all."""
    return awards.join(bids.select("lot").distinct(), "lot", "left_anti").select("lot", "company")


def lot_bid_amounts(lines: DataFrame, line_col: str = "line", min_length: int = 11) -> DataFrame:
    """Per lot, the bids carrying a numeric amount: how many, the lowest, the highest and
    the spread (highest over lowest, null unless the lowest is positive).

    Bids are the distinct raw lines kept by :func:`clean_tender_pairs`; the
    amount is the trimmed third field read as a decimal number. Identical
    amounts from a cover bidder narrow the spread, a classic bid-rigging sign.
    """
    distinct = lines.select(F.col(line_col).alias("line")).distinct() \
        .where(F.length("line") >= min_length)
    f = split_fields(F.col("line"), "\t")
    bids = distinct.select(field_or_empty(f, 1).alias("lot"), parse_double(field(f, 3)).alias("amount"))
    stats = bids.groupBy("lot").agg(
        F.count("amount").alias("priced_bids"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    return stats.where(F.col("priced_bids") > 0).withColumn(
        "spread", F.when(F.col("min_amount") > 0, F.col("max_amount") / F.col("min_amount")))


# ---------------------------------------------------------------- runs over a data folder

def _pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (clean_tender_pairs(load(spark, folder, "tender_bids")),
            clean_tender_pairs(load(spark, folder, "tender_awards")))


def run_bidding_rings(spark: SparkSession, folder: str) -> DataFrame:
    return bidding_rings(*_pairs(spark, folder))


def run_cover_bidders(spark: SparkSession, folder: str) -> DataFrame:
    return cover_bidders(*_pairs(spark, folder))


def run_lot_ring_activity(spark: SparkSession, folder: str) -> DataFrame:
    return lot_ring_activity(_pairs(spark, folder)[0], load(spark, folder, "company_watchlist"))


def run_lot_bid_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return lot_bid_amounts(load(spark, folder, "tender_bids"))


def run_clean_tender_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return clean_tender_pairs(load(spark, folder, "tender_bids"))


def run_cobidder_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return cobidder_pairs(*_pairs(spark, folder))


def run_repeat_cobidder_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_cobidder_pairs(*_pairs(spark, folder))


def run_lot_bidder_lists(spark: SparkSession, folder: str) -> DataFrame:
    return lot_bidder_lists(_pairs(spark, folder)[0])


def run_losing_bid_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return losing_bid_pairs(*_pairs(spark, folder))


def run_winning_bid_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return winning_bid_pairs(*_pairs(spark, folder))


def run_tender_companies(spark: SparkSession, folder: str) -> DataFrame:
    return tender_companies(*_pairs(spark, folder))


def run_tender_pairs_union(spark: SparkSession, folder: str) -> DataFrame:
    return tender_pairs_union(*_pairs(spark, folder))


def run_awards_without_bids(spark: SparkSession, folder: str) -> DataFrame:
    return awards_without_bids(*_pairs(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _clean(table: str, name: str) -> str:
    return rf"""
{name}_l AS (SELECT DISTINCT line FROM {table}),
{name}_s AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM {name}_l
             WHERE length(line) > 10),
{name} AS (SELECT string_split(s, chr(9))[1] AS lot,
           coalesce(string_split(s, chr(9))[2], '') AS company FROM {name}_s)"""


_BOTH = _clean("tender_bids", "bids") + "," + _clean("tender_awards", "awards")

CLEAN_BID_PAIRS_SQL = f"WITH {_clean('tender_bids', 'bids')} SELECT lot, company FROM bids"

_PAIRS = f"""WITH RECURSIVE {_BOTH},
pc AS (SELECT a.company AS winner, b.company AS bidder, count(*) AS pair_count
       FROM awards a JOIN bids b ON a.lot = b.lot
       WHERE a.company <> b.company AND length(a.company) > 5 AND length(b.company) > 5
       GROUP BY a.company, b.company)"""

COBIDDER_PAIRS_SQL = f"""{_PAIRS}
SELECT winner, bidder, pair_count,
  CAST(row_number() OVER (ORDER BY pair_count DESC, winner, bidder) AS INTEGER) AS rank
FROM pc ORDER BY pair_count DESC, winner, bidder LIMIT 10"""

REPEAT_COBIDDER_PAIRS_SQL = f"{_PAIRS} SELECT winner, bidder, pair_count FROM pc WHERE pair_count >= 2"

BIDDING_RINGS_SQL = f"""{_PAIRS},
l AS (SELECT x.winner AS a, x.bidder AS b FROM pc x JOIN pc y
        ON x.winner = y.bidder AND x.bidder = y.winner
      WHERE x.pair_count >= 2 AND y.pair_count >= 2),
near AS (SELECT a, a AS b FROM l UNION SELECT near.a, l.b FROM near JOIN l ON near.b = l.a),
rings AS (SELECT a AS company, min(b) AS ring, count(*) AS ring_size FROM near GROUP BY a)
SELECT company, ring, ring_size, partners FROM rings
JOIN (SELECT a AS company, count(*) AS partners FROM l GROUP BY a) USING (company)"""

LOT_RING_ACTIVITY_SQL = f"""WITH {_clean('tender_bids', 'bids')}
SELECT lot, count(DISTINCT company) FILTER (
  WHERE company IN (SELECT company FROM company_watchlist WHERE length(company) > 5))
  AS watched_bidders
FROM bids GROUP BY lot"""

LOT_BIDDER_LISTS_SQL = f"""WITH {_clean('tender_bids', 'bids')}
SELECT lot, list(company ORDER BY company) AS bidders FROM bids GROUP BY lot"""

LOSING_BID_PAIRS_SQL = f"""WITH {_BOTH}
SELECT lot, company FROM bids b WHERE NOT EXISTS
  (SELECT 1 FROM awards a WHERE a.lot = b.lot AND a.company = b.company)"""

WINNING_BID_PAIRS_SQL = f"WITH {_BOTH} SELECT lot, company FROM bids INTERSECT SELECT lot, company FROM awards"

TENDER_COMPANIES_SQL = f"""WITH {_BOTH},
t AS (SELECT company, 1 AS b, 0 AS a FROM bids UNION ALL SELECT company, 0, 1 FROM awards)
SELECT company, CAST(sum(b) AS BIGINT) AS bids, CAST(sum(a) AS BIGINT) AS awards FROM t
WHERE length(company) > 5 GROUP BY company"""

TENDER_PAIRS_UNION_SQL = f"""WITH {_BOTH}
SELECT lot, company, 'bid' AS source FROM bids
UNION ALL SELECT lot, company, 'award' FROM awards"""

AWARDS_WITHOUT_BIDS_SQL = f"""WITH {_BOTH}
SELECT lot, company FROM awards a WHERE NOT EXISTS (SELECT 1 FROM bids b WHERE b.lot = a.lot)"""

LOT_BID_AMOUNTS_SQL = r"""
WITH d AS (SELECT DISTINCT line FROM tender_bids),
s AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM d WHERE length(line) > 10),
f AS (SELECT string_split(s, chr(9)) AS f FROM s),
a AS (SELECT f[1] AS lot, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM f),
v AS (SELECT lot, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(t AS DOUBLE) END AS amount FROM a)
SELECT lot, count(amount) AS priced_bids, min(amount) AS min_amount, max(amount) AS max_amount,
  CASE WHEN min(amount) > 0 THEN max(amount) / min(amount) END AS spread
FROM v GROUP BY lot HAVING count(amount) > 0"""

COVER_BIDDERS_SQL = f"""WITH {_BOTH},
b AS (SELECT DISTINCT lot, company FROM bids WHERE length(company) > 5),
a AS (SELECT DISTINCT lot, company AS winner FROM awards WHERE length(company) > 5),
r AS (SELECT b.*, EXISTS (SELECT 1 FROM a WHERE a.lot = b.lot AND a.winner = b.company) AS won,
        EXISTS (SELECT 1 FROM a WHERE a.lot = b.lot) AS closed FROM b),
c AS (SELECT company, count(*) AS lots_bid, count(*) FILTER (WHERE won) AS lots_won,
        count(*) FILTER (WHERE closed AND NOT won) AS lots_lost FROM r GROUP BY company),
l AS (SELECT company, winner, count(*) AS n, row_number() OVER (
        PARTITION BY company ORDER BY count(*) DESC, winner) AS place
      FROM r JOIN a ON r.lot = a.lot WHERE NOT won GROUP BY company, winner)
SELECT c.*, winner AS main_winner, coalesce(n, 0) AS lots_lost_to_main
FROM c LEFT JOIN l ON c.company = l.company AND place = 1"""

"""URL filter: host and path rules first, a character language-model ratio for the rest.

URLs that a rule decides are the training data of two variable-order Markov
models, one for accepted and one for rejected URLs. A URL that no rule fits is
judged by the difference of its two log-likelihoods per character, against a
threshold calibrated on the URLs the rules decide. Everything is native
DataFrame code: n-grams are counted over all URLs with map-side partial sums,
and the finished model is one small array (30 symbols, three characters: 27,000
numbers) whose size does not depend on the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: host and path prefix, with the verdict for URLs that it fits
DEFAULT_RULES = (("net/", "block"), ("example.net/en/", "allow"),
                 ("example.com/de/", "block"), ("org/fr/", "allow"))

#: The models see letters, "0" for any digit, "/", "." and "-" for anything else.
SYMBOLS = LOWER + "0/.-"
BASE = len(SYMBOLS)
#: A symbol's code is its character code less this one, after translation.
FIRST_CODE = 48
CODED = "".join(chr(FIRST_CODE + i) for i in range(BASE))


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits the URL, else null.

    A rule is a host, then a path from its first ``/`` on. It fits its host and
    all subdomains when the URL's path starts with the rule's.
    """
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def symbol_codes(host: Column, path: Column) -> Column:
    """The URL as an array of symbol codes, after two ``/`` that start every URL."""
    text = F.translate(F.concat(F.lit("//"), host, path), UPPER, LOWER)
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), "[^a-z0/.]", "-")
    return F.transform(F.split(F.translate(text, SYMBOLS, CODED), ""),
                       lambda c: F.ascii(c) - FIRST_CODE)


def trigram_codes(codes: Column) -> Column:
    """One number for each character and the two before it.

    ``codes`` is read anew for every character, so it should be a computed column.
    """
    return F.when(F.size(codes) > 2, F.transform(
        F.sequence(F.lit(0), F.size(codes) - 3),
        lambda i: (F.get(codes, i) * BASE + F.get(codes, i + 1)) * BASE + F.get(codes, i + 2)))


def log_ratio_table(labelled: DataFrame) -> DataFrame:
    """For every trigram, log P(last | first two) when accepted less that when rejected.

    ``labelled`` has ``grams`` (trigram codes) and ``accepted`` (boolean). Each
    order is smoothed with the next shorter one, weighted by the number of
    different characters seen after the context (Witten-Bell), down to equal
    chances for all symbols; contexts never seen fall through to shorter ones.
    """
    # Before a plain explode, Spark filters out empty arrays and computes all grams once more for
    # it. The outer one gives them a null gram instead, which no row of the table matches.
    seen = (labelled.select(F.explode_outer("grams").alias("gram"), "accepted")
            .groupBy("gram").agg(F.count_if("accepted").alias("a"),
                                 F.count_if(~F.col("accepted")).alias("r")))
    table = (labelled.sparkSession.range(BASE ** 3).select(F.col("id").cast("int").alias("gram"))
             .join(seen, "gram", "left").fillna(0))
    chance = {"a": F.lit(1.0 / BASE), "r": F.lit(1.0 / BASE)}
    for order in (1, 2, 3):
        ending = F.col("gram") % BASE ** order
        same = Window.partitionBy(ending)
        context = Window.partitionBy(F.floor(ending / BASE))
        table = table.withColumns({f"n_{s}": F.sum(s).over(same) for s in chance})
        # The table has BASE ** (3 - order) rows for each ending of this length.
        table = table.withColumns(
            {f"types_{s}": F.count_if(F.col(f"n_{s}") > 0).over(context) / BASE ** (3 - order)
             for s in chance} | {f"total_{s}": F.sum(s).over(context) for s in chance})
        table = table.withColumns({f"p_{s}": F.when(
            F.col(f"total_{s}") > 0, (F.col(f"n_{s}") + F.col(f"types_{s}") * p)
            / (F.col(f"total_{s}") + F.col(f"types_{s}"))).otherwise(p)
            for s, p in chance.items()})
        chance = {s: F.col(f"p_{s}") for s in chance}
    return table.select("gram", (F.log("p_a") - F.log("p_r")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    ``score`` is the mean log-likelihood ratio per character. The threshold lies
    between the mean scores of accepted and of rejected URLs, as many standard
    deviations from one as from the other. With no URL on one side nothing can
    be learned, and URLs without a rule are allowed. A null URL or one without
    ``://`` has empty host and path, no characters to score, and is blocked only
    if a score of 0 lies below the threshold. Columns of the input that bear one
    of the new names are replaced.
    """
    url_col = F.col(url)
    base = pages.select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")],
        url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    base = (base.withColumn("__hit", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("__codes", symbol_codes(F.col("host"), F.col("path")))
            .withColumn("__grams", trigram_codes(F.col("__codes"))))
    labelled = base.where(F.col("__hit").isNotNull()).select(
        F.col("__grams").alias("grams"), (F.col("__hit.verdict") == "allow").alias("accepted"))
    ratios = log_ratio_table(labelled).orderBy("gram").collect()  # always BASE ** 3 rows
    # One text literal, which the optimizer turns into an array once per query.
    model = F.split(F.lit(",".join(repr(r["ratio"]) for r in ratios)), ",").cast("array<double>")

    def score(codes: Column) -> Column:
        total = F.aggregate(codes, F.lit(0.0), lambda acc, g: acc + F.get(model, g))
        return F.coalesce(total / F.size(codes), F.lit(0.0))

    spread = (labelled.select("accepted", score(F.col("grams")).alias("s")).groupBy()
              .agg(*[f(F.when(F.col("accepted") == side, F.col("s"))).alias(name + str(side))
                     for f, name in ((F.mean, "mean"), (F.stddev_pop, "dev"))
                     for side in (True, False)]))
    devs = F.col("devTrue") + F.col("devFalse")
    threshold = spread.select(F.when(
        devs > 0, (F.col("meanTrue") * F.col("devFalse") + F.col("meanFalse") * F.col("devTrue"))
        / devs).otherwise((F.col("meanTrue") + F.col("meanFalse")) / 2)).first()[0]
    return (base.withColumn("score", score(F.col("__grams")))
            .withColumn("rule", F.col("__hit.rule"))
            .withColumn("verdict", F.coalesce(
                F.col("__hit.verdict"),
                F.when(F.col("score") < F.lit(threshold), F.lit("block")).otherwise(F.lit("allow"))))
            .drop("__hit", "__codes", "__grams"))


def run_filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")

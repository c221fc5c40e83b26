"""Word counts over free-text lines.

Words are the pieces between separators by the JVM split rules: trailing empty
pieces dropped, leading and inner ones kept as the empty word. Counting is
``explode`` plus a native aggregate with map-side combining, so a very frequent
word is summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import lower_text, split_fields
from tallyflow.operators.extensions import count_with_mapper, map_batches
from tallyflow.operators.relational import explode_tokens, with_global_position
from tallyflow.plans.tables import load


def line_tokens(lines: DataFrame, sep: str = ",", col: str = "line") -> DataFrame:
    """One row per word occurrence, as written."""
    return explode_tokens(lines, col, sep, "token")


def word_count(lines: DataFrame, sep: str = ",", col: str = "line") -> DataFrame:
    """Occurrences per distinct word; case and spaces matter."""
    words = lines.select(F.explode(split_fields(F.col(col), sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_ignore_case(lines: DataFrame, sep: str = "\t", col: str = "line") -> DataFrame:
    """Occurrences per lower-cased word, each line lower-cased before splitting."""
    return word_count(lines.select(lower_text(F.col(col)).alias(col)), sep, col)


def word_count_by_frequency(lines: DataFrame, sep: str = ",", col: str = "line") -> DataFrame:
    """Word counts ranked from most to least frequent (ties by word)."""
    ranked = with_global_position(word_count(lines, sep, col),
                                  [F.desc("count"), F.asc("word")], "rank")
    return ranked.select("word", "count", "rank")


def lower_words(line: Column) -> Column:
    """A mapper emitting the lower-cased words of a line split on commas and tabs."""
    return split_fields(F.regexp_replace(lower_text(line), "\t", ","), ",")


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(load(spark, folder, "text_lines"))


def run_word_count_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_ignore_case(load(spark, folder, "text_lines"))


def run_word_count_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_by_frequency(load(spark, folder, "text_lines"))


def run_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return line_tokens(load(spark, folder, "text_lines"))


def run_count_with_mapper(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the lower-cased comma- or tab-separated words of every line."""
    return count_with_mapper(load(spark, folder, "text_lines"), lower_words, key="word")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _words(sep_sql: str, text: str = "line") -> str:
    return rf"""
l AS (SELECT {text} AS line, regexp_replace({text}, '{sep_sql}+$', '') AS s FROM text_lines),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
             ELSE string_split(s, '{sep_sql}') END) AS word FROM l)"""


WORD_COUNT_SQL = f"WITH {_words(',')} SELECT word, count(*) AS count FROM w GROUP BY word"

WORD_COUNT_IGNORE_CASE_SQL = rf"""
WITH l AS (SELECT lower(line) AS line, regexp_replace(lower(line), '\t+$', '') AS s
           FROM text_lines),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
             ELSE string_split(s, chr(9)) END) AS word FROM l)
SELECT word, count(*) AS count FROM w GROUP BY word"""

WORD_COUNT_BY_FREQUENCY_SQL = f"""WITH {_words(',')},
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank FROM c"""

LINE_TOKENS_SQL = f"WITH {_words(',')} SELECT word AS token FROM w"

LOWER_WORDS_COUNT_SQL = rf"""
WITH l AS (SELECT replace(lower(line), chr(9), ',') AS line FROM text_lines),
m AS (SELECT line, regexp_replace(line, ',+$', '') AS s FROM l),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
             ELSE string_split(s, ',') END) AS word FROM m)
SELECT word, count(*) AS count FROM w GROUP BY word"""


# ---------------------------------------------------------------- per-partition batches

def _adjacent_pairs(batches):
    import pandas as pd
    for batch in batches:
        firsts, seconds = [], []
        for words in batch["words"]:
            if words is None:
                continue
            for a, b in zip(words[:-1], words[1:]):
                firsts.append(a)
                seconds.append(b)
        yield pd.DataFrame({"first": firsts, "second": seconds})


def word_pairs(lines: DataFrame, sep: str = ",", col: str = "line") -> DataFrame:
    """Every pair of adjacent words of each line, computed per partition in Arrow batches.

    The split is native; only the pairing runs in Python, one batch at a time.
    """
    words = lines.select(split_fields(F.col(col), sep).alias("words"))
    return map_batches(words, _adjacent_pairs, "first string, second string")


def run_partition_batch_transform(spark: SparkSession, folder: str) -> DataFrame:
    return word_pairs(load(spark, folder, "text_lines"))


WORD_PAIRS_SQL = rf"""
WITH l AS (SELECT line, regexp_replace(line, ',+$', '') AS s FROM text_lines),
w AS (SELECT CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
             ELSE string_split(s, ',') END AS w FROM l),
i AS (SELECT w, unnest(range(1, len(w))) AS k FROM w WHERE len(w) >= 2)
SELECT w[k] AS first, w[k + 1] AS second FROM i"""

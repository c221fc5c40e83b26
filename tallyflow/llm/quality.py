"""Quality rules: fixed limits, then gradient-boosted trees over document statistics.

One pass over the whole texts computes each document's statistics with numpy.
The trees learn from a bounded sample of labelled documents (their statistics
are a few numbers each) and are sent to the tasks as small node arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.boosting import Trees, fit_trees
from tallyflow.llm.columns import IS_SPACE, count_per_row, mix, text_slices, texts_of, window_hashes

#: Words in a window when looking for repetition inside a text.
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Features of the trees and the direction each may move the chance of good quality.
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1,
            "repeat_share": -1, "upper_share": -1, "digit_share": 0, "mark_share": 0,
            "distinct_share": 0, "line_words": 0}

_BYTES = np.arange(256)
IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
IS_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
IS_MARK = np.isin(_BYTES, list(b"!?.,;:"))
IS_LATER_BYTE = (_BYTES & 0xC0) == 0x80  # of a character of several bytes

MODEL_ROWS = 20_000


def repeated_words(words: np.ndarray, ends: np.ndarray, length: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside windows of ``length`` words that occur twice or more in it.

    ``words`` has a hash for each word of all texts and ``ends`` where each text
    begins, with the end of the last.
    """
    hashes = window_hashes(words, length)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    own = np.flatnonzero(text[:len(hashes)] == text[len(text) - len(hashes):])
    keys = mix(hashes[own], text[own].astype(np.uint64))
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    found = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        # Binary search in the few repeated keys, not in all.
        at = own[np.isin(keys, np.unique(twice))]
        np.add.at(found, at, 1)
        np.add.at(found, at + length, -1)
    return count_per_row(np.cumsum(found)[:-1] > 0, ends)


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` and the ``FEATURES`` of each text of a slice, a row each."""
    space = IS_SPACE[data]
    hashes, n_words, distinct, dup_lines, n_lines = [], [], [], [], []
    for text in texts_of(data, offsets):
        words = text.split()
        own = list(map(hash, words))
        hashes += own
        n_words.append(len(own))
        distinct.append(len(set(own)))
        lines = [x for x in text.split(b"\n") if x.strip()]
        n_lines.append(len(lines))
        dup_lines.append(len(lines) - len(set(lines)))
    n_words, n_lines, dup_lines = (np.array(x, np.int64) for x in (n_words, n_lines, dup_lines))
    ends = np.concatenate([[0], np.cumsum(n_words)])
    repeats = repeated_words(np.array(hashes, np.int64).view(np.uint64), ends)
    chars = count_per_row(~(space | IS_LATER_BYTE[data]), offsets)
    symbols, upper, digits, marks = (
        count_per_row(kind[data], offsets) for kind in (IS_SYMBOL, IS_UPPER, IS_DIGIT, IS_MARK))
    some, some_chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n_words), chars / some, symbols / some_chars, dup_lines / np.maximum(n_lines, 1),
        repeats / some, upper / some_chars, digits / some_chars, marks / some_chars,
        np.array(distinct) / some, n_words / np.maximum(n_lines, 1)], 1)
    return np.stack([n_words, chars, symbols, dup_lines, repeats], 1), features


def _statistics_map(trees: Trees | None, key: str, features: bool
                    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            counts, values = document_statistics(data, offsets)
            columns = {key: rows.column(key)} | dict(zip(COUNTS, counts.T))
            if features:
                columns |= dict(zip(FEATURES, values.T))
            else:
                columns["quality"] = (trees.predict(values) if trees else np.ones(len(values)))
            yield pa.RecordBatch.from_pydict(
                {k: v if isinstance(v, pa.Array) else pa.array(np.ascontiguousarray(v))
                 for k, v in columns.items()})
    return run


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MODEL_ROWS
                      ) -> Trees | None:
    """Trees fitted to ``labels.quality`` on at most ``max_rows`` labelled documents.

    The sample takes the labels with the smallest hashes of their ``doc_id``.
    Rows without a label are left out; with fewer than two kinds of labels there
    is nothing to learn and the result is None.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    schema = ", ".join(["doc_id long"] + [f"{c} long" for c in COUNTS]
                       + [f"{c} double" for c in FEATURES])
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    known = chosen.mapInArrow(_statistics_map(None, "doc_id", True), schema)
    rows = known.join(F.broadcast(sample), "doc_id").orderBy("doc_id", "label").toPandas()
    if rows["label"].nunique() < 2:
        return None
    return fit_trees(rows[list(FEATURES)].to_numpy(float), (rows["label"] > 0).to_numpy(float),
                     list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees | None, least: float = 0.5,
                  min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT
                  ) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts, ``base_failed``, ``quality`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or with too
    many words in repeated passages; a null or empty text has no words and
    fails. Otherwise it is kept if the trees give it a chance of ``least`` or
    more of being good; without trees it is kept. Every input row gives one
    row, repeated rows too, and other columns play no part.
    """
    schema = ", ".join(["doc_id long"] + [f"{c} long" for c in COUNTS] + ["quality double"])
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _statistics_map(trees, "doc_id", False), schema)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least))


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, learned from the table of labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    trees = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, trees)

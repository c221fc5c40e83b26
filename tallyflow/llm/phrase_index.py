"""Positional inverted index over documents, and the search for benchmark text in it.

The index is split into segments of a few megabytes of text. A segment has one
row for each term with the places where it stands, and one row that lists its
documents. A phrase is found by intersecting its terms' places, each moved back
by the term's offset in the phrase, from the rarest term in the segment on. Only
terms of the searched texts are stored, so common words elsewhere cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.columns import text_slices, texts_of
from tallyflow.session import scratch_dir

PHRASE_WORDS = 10
#: Unused places between two documents, more than any phrase or distance spans.
GAP = 1 << 10
#: Bytes of searched text that one pass over the index takes.
SEARCH_BYTES = 16 << 20

#: Lower-cases A-Z and turns every other ASCII character but 0-9 and a-z into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                   else 32 for b in range(256))

INDEX_SCHEMA = "segment long, term string, places array<int>, doc_ids array<long>"


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def build_index(docs: DataFrame, terms: Iterable[bytes]) -> DataFrame:
    """Postings of ``terms`` in ``docs``, with ``INDEX_SCHEMA``.

    In a segment's row without a term, ``doc_ids`` lists its documents and
    ``places`` their numbers of words. A null text has no words.
    """
    terms = sorted(terms)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {t: i for i, t in enumerate(terms)}
        segment = TaskContext.get().partitionId() << 32
        for rows, data, offsets in text_slices(batches):
            found, counts = [], []
            for text in texts_of(data, offsets):
                words = words_of(text)
                found.append(np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)))
                counts.append(len(words))
            term = np.concatenate(found)
            place = np.arange(len(term)) + GAP * np.repeat(np.arange(len(counts)), counts)
            postings = np.sort((term << 32 | place)[term >= 0])
            term = postings >> 32
            first = np.flatnonzero(np.diff(term, prepend=-1))
            places = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], first, [len(term)]]) + np.array(
                    [0] + [len(counts)] * (len(first) + 1)), pa.int32()),
                pa.array(np.concatenate([counts, postings & 0xFFFFFFFF]).astype(np.int32)))
            n = len(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n + 1, segment)),
                 pa.array([None] + [terms[t].decode() for t in term[first]], pa.string()),
                 places, pa.array([rows.column("doc_id").to_pylist()] + [None] * n,
                                  pa.list_(pa.int64()))],
                ["segment", "term", "places", "doc_ids"])
            segment += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX_SCHEMA)


class Segment:
    """One segment's postings: sorted numbers of term and place."""

    def __init__(self, rows: pa.Table, numbers: dict[str, int]):
        rows = rows.combine_chunks().to_batches()[0]
        names, lists = rows.column("term").to_pylist(), rows.column("places")
        terms, head = [numbers.get(t, -1) for t in names], names.index(None)
        self.doc_ids = np.array(rows.column("doc_ids")[head].as_py(), object)
        self.n_words = np.array(lists[head].as_py(), np.int64)
        self.starts = np.cumsum(self.n_words) - self.n_words + GAP * np.arange(len(self.n_words))
        places = [lists[i].values.to_numpy() for i in range(len(terms))]
        self.counts = np.zeros(len(numbers), np.int64)
        keys = []
        for t, p in zip(terms, places):
            if t >= 0:
                self.counts[t] = len(p)
                keys.append((t << 32) + p.astype(np.int64))
        self.keys = np.sort(np.concatenate(keys)) if keys else np.empty(0, np.int64)
        self.first = np.cumsum(self.counts) - self.counts

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``terms`` all its places: (index into ``terms``, place)."""
        n = self.counts[terms]
        which = np.repeat(np.arange(len(terms)), n)
        within = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        return which, self.keys[self.first[terms][which] + within] & 0xFFFFFFFF

    def has(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands anywhere from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, (terms << 32) + np.maximum(low, 0))
        return (at < len(self.keys)) & (
            self.keys[np.minimum(at, len(self.keys) - 1)] <= (terms << 32) + high)

    def find(self, phrases: np.ndarray, slack: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All matches of ``phrases`` (a row of terms each): (phrase, place).

        Without ``slack`` a match has every term at its offset, and the place is
        the phrase's start. With it, a match is a place of the phrase's rarest
        term with each other term at most ``slack`` words away.
        """
        if not len(self.keys) or not len(phrases):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rarest_first = np.argsort(self.counts[phrases], axis=1, kind="stable")
        phrase, place = self.places(phrases[np.arange(len(phrases)), rarest_first[:, 0]])
        if slack is None:
            place = place - rarest_first[phrase, 0]
        for k in range(1, phrases.shape[1]):
            offset = rarest_first[phrase, k]
            low, high = ((place + offset,) * 2 if slack is None else (place - slack, place + slack))
            good = self.has(phrases[phrase, offset], low, high)
            phrase, place = phrase[good], place[good]
        return phrase, place


def _phrases(items: Sequence[tuple[object, list[bytes]]], numbers: dict[str, int], length: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
    """Windows of term numbers by length, with the item each comes from."""
    by_length: dict[int, tuple[list, list]] = {}
    for i, (_, words) in enumerate(items):
        terms = [numbers[w.decode()] for w in words]
        n = min(length, len(terms))
        for at in range(len(terms) - n + 1 if n else 0):
            owners, windows = by_length.setdefault(n, ([], []))
            owners.append(i)
            windows.append(terms[at:at + n])
    return [(np.array(o), np.array(w, np.int64)) for o, w in by_length.values()]


def search_index(index: DataFrame, items: Sequence[tuple[object, list[bytes]]],
                 length: int = PHRASE_WORDS, slack: int | None = None) -> DataFrame:
    """Rows (doc_id, item, first, last): stretches of words that match an item.

    Every run of ``length`` words of an item is searched; a shorter item is one
    phrase. ``item`` is the item's position in ``items``. Overlapping matches of
    one item make one stretch. With ``slack`` the words may stand in any order,
    at most that many words from the rarest one, and a match is that one word.
    """
    if slack is not None and slack >= GAP or length >= GAP:
        raise ValueError(f"phrases and distances must span less than {GAP} words")
    numbers = {w.decode(): i for i, w in enumerate(sorted({w for _, ws in items for w in ws}))}
    phrases = _phrases(items, numbers, length)

    def run(rows: pa.Table) -> pa.Table:
        segment, found = Segment(rows, numbers), []
        for owners, windows in phrases:
            phrase, place = segment.find(windows, slack)
            span = windows.shape[1] if slack is None else 1
            found.append(np.stack([owners[phrase], place, place + span - 1], 1))
        item, first, last = np.concatenate(found or [np.empty((0, 3), np.int64)]).T
        order = np.lexsort((first, item))
        item, first, last = item[order], first[order], last[order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (first[1:] > last[:-1] + 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(item))[:len(begin)] - 1
        doc = np.searchsorted(segment.starts, first[begin], "right") - 1
        return pa.table({"doc_id": pa.array(segment.doc_ids[doc].tolist(), pa.int64()),
                         "item": item[begin], "first": first[begin] - segment.starts[doc],
                         "last": last[end] - segment.starts[doc]})

    return index.groupBy("segment").applyInArrow(
        run, "doc_id long, item long, first long, last long")


def _blocks(items: DataFrame, most: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The searched texts as lists of words, in blocks of about ``most`` bytes."""
    block, size = [], 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        block.append((row["item_id"], words_of((row["text"] or "").encode())))
        size += len(row["text"] or "")
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS,
                       block_bytes: int = SEARCH_BYTES) -> DataFrame:
    """Per document the words that stand in ``items`` too, and in which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted ids,
    comma-joined), contaminated and ``hits`` (the stretches of hit words, as
    first and last). The index is written to the shared checkpoint folder. Items
    without words match nothing; the searched texts pass the driver in blocks of
    ``block_bytes``, with one index and one pass each. Rows that share a doc_id
    share what was found in any of them. An empty table gives an empty result.
    """
    spark, found, counts = docs.sparkSession, [], None
    for block in _blocks(items, block_bytes):
        path = scratch_dir(spark, "phrase-index")
        build_index(docs, {w for _, words in block for w in words}).write.parquet(path)
        index = spark.read.parquet(path)
        names = F.split(F.lit(",".join(str(i) for i, _ in block)), ",")
        found.append(search_index(index, block, length).select(
            "doc_id", F.get(names, F.col("item").cast("int")).alias("item_id"), "first", "last"))
        counts = counts or index
    if counts is None:
        path = scratch_dir(spark, "phrase-index")
        build_index(docs, ()).write.parquet(path)
        counts = spark.read.parquet(path)
        found.append(spark.createDataFrame(
            [], "doc_id long, item_id string, first long, last long"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    per_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        merged(F.sort_array(F.collect_list(F.struct("first", "last")))).alias("hits"))
    words = counts.where("term is null").select(F.explode(F.arrays_zip("doc_ids", "places"))
                                                .alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.places").cast("long").alias("n_words"))
    none = F.array().cast("array<struct<first:long,last:long>>")
    return words.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words",
        F.aggregate(F.coalesce("hits", none), F.lit(0).cast("long"),
                    lambda n, h: n + h["last"] - h["first"] + 1).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("hits").isNotNull().alias("contaminated"), F.coalesce("hits", none).alias("hits"))


def merged(stretches: Column) -> Column:
    """Sorted stretches with those that overlap or touch joined."""
    kind = "array<struct<first:long,last:long>>"

    def add(done: Column, one: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["first"].alias("first"),
                          F.greatest(last["last"], one["last"]).alias("last"))
        return F.when(last["last"] + 1 >= one["first"], F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(one)))

    return F.aggregate(stretches, F.array().cast(kind), add)


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Exact removal of long strings that occur earlier in a corpus, by suffix arrays.

Suffix arrays over a whole corpus would need its text on one machine. Here each
100-byte string is assigned to an anchor: the short string inside it with the
least hash. Equal strings have equal anchors, so it suffices to compare the
stretches around equal anchors:

1. One pass cuts every document into stretches by anchor and keeps two hashes of
   each. Stretches whose anchor occurs once are done with, and equal stretches
   are collapsed into their first occurrence: the later ones are repeats.
2. The different stretches around an anchor are fetched and put into shards, each
   with its own suffix array. Neighbours with long common prefixes are the same
   string. An anchor's stretches may fill several shards; those are merged by
   binary search in the sorted strings of the shards before.
3. Repeats are joined to their documents and cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.llm.columns import _BYTE_VALUES, _power_tables, mix, text_slices, texts_of
from tallyflow.llm.suffix_arrays import MAX_BYTES, common_prefixes, suffix_array
from tallyflow.session import InterimTables

REPEAT_BYTES = 100
ANCHOR_BYTES = 24
SLICE_BYTES = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = REPEAT_BYTES
              ) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes with the same anchor, inside each text.

    Returns, for each run: text, start in the text, number of strings, hash of
    the anchor and hash of the run's whole bytes.
    """
    n = len(data)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    strings = max(0, n - length + 1)
    valid = own[:strings] == own[length - 1:]
    powers = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[0, :n], out=sums[1:])
    short = max(0, n - ANCHOR_BYTES + 1)
    one = np.ones(1, np.uint64)
    hashes = mix((sums[ANCHOR_BYTES:] - sums[:short]) * powers[1, :short], one)
    # The hash's upper bits with the position below: the least is the leftmost of equals.
    bits = np.uint64(max(n, 2).bit_length())
    least = (hashes >> bits << bits) | np.arange(short, dtype=np.uint64)
    width, reach = length - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchor = (least[:strings] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    at = np.flatnonzero(valid)
    anchor = anchor[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    start, count = at[first], np.diff(np.append(first, len(at)))
    anchor = anchor[first]
    whole = (sums[start + count + length - 1] - sums[start]) * powers[1][start]
    whole = mix(whole, (count + (anchor - start << 20)).astype(np.uint64))
    return own[start], start - offsets[own[start]], count, hashes[anchor], whole


def _later_copies(anchor: np.ndarray, whole: np.ndarray, id_: np.ndarray, start: np.ndarray
                  ) -> np.ndarray:
    """Which stretches equal one of these that starts earlier."""
    order = np.lexsort((start, id_, whole, anchor))
    anchor, whole, id_, start = (x[order] for x in (anchor, whole, id_, start))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = np.empty(len(order), bool)
    later[order] = (id_ != id_[first]) | (start != start[first])
    return later


def _stretch_rows(docs: DataFrame, length: int) -> DataFrame:
    """All stretches; ``later`` marks copies of earlier ones in the same slice of texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE_BYTES):
            text, start, count, anchor, whole = stretches(data, offsets, length)
            ids = rows.column("id").take(pa.array(text))
            later = _later_copies(anchor, whole, ids.to_numpy(), start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), ids,
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(later)],
                ["anchor", "whole", "id", "start", "count", "later"])
    return docs.mapInArrow(run, "anchor long, whole long, id long, start int, count int, later boolean")


def _collapse(rows: DataFrame) -> DataFrame:
    """Rows of repeated anchors: later copies of a stretch (``later``), and first ones to compare.

    Copies already known as later ones are dealt by their place, so a line that
    half of the corpus repeats sends each slice's first copy to its anchor's task.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts = ["anchor", "id", "start", "count", "later"], []
        for batch in batches:
            known = batch.column("later")
            yield batch.filter(known).select(names)
            parts.append(batch.filter(pc.invert(known)))
        if not parts:
            return
        anchor, whole, id_, start, count, _ = (
            c.to_numpy() for c in pa.Table.from_batches(parts).columns)
        by_anchor = np.sort(anchor)
        twice = np.unique(by_anchor[1:][by_anchor[1:] == by_anchor[:-1]])
        at = np.flatnonzero(np.isin(anchor, twice))
        at = at[np.lexsort((start[at], id_[at], whole[at], anchor[at]))]
        anchor, whole, id_, start, count = (x[at] for x in (anchor, whole, id_, start, count))
        new_anchor = np.ones(len(at), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new = new_anchor.copy()
        new[1:] |= whole[1:] != whole[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        later = (id_ != id_[first]) | (start != start[first])
        group = np.cumsum(new_anchor) - 1
        kinds = np.bincount(group, new) if len(at) else np.empty(0)
        out = np.flatnonzero(later | new & (kinds[group] > 1))
        for a in range(0, len(out), 50_000):
            k = out[a:a + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[k]) for x in (anchor, id_, start, count, later)], names)
    return rows.repartition(F.when(F.col("later"), F.xxhash64("id", "start")).otherwise(F.col("anchor"))) \
        .mapInArrow(run, "anchor long, id long, start int, count int, later boolean")


def _fetch(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` stretches."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE_BYTES):
            lists = rows.column("wanted")
            items = lists.flatten()
            counts = np.diff(lists.offsets.to_numpy())
            anchor, start, count = (items.field(i).to_numpy() for i in range(3))
            a = np.repeat(offsets[:-1], counts) + start
            b = a + count + length - 1
            body = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.repeat(rows.column("id").to_numpy(), counts)),
                 pa.array(start), pa.array([body[x:y] for x, y in zip(a.tolist(), b.tolist())],
                                           pa.binary())], ["anchor", "id", "start", "bytes"])
    per_doc = wanted.groupBy("id").agg(
        F.collect_list(F.struct("anchor", "start", "count")).alias("wanted"))
    return docs.dropDuplicates(["id"]).join(per_doc, "id").mapInArrow(
        run, "anchor long, id long, start int, bytes binary")


class Shards:
    """Finds repeats among stretches that come sorted by anchor, document and start.

    Each full shard gets a suffix array. Strings of the last anchor are kept,
    sorted, because the next shard may go on with it.
    """

    def __init__(self, length: int, shard_bytes: int = MAX_BYTES):
        self.length, self.shard_bytes = length, shard_bytes
        self.anchor: int | None = None
        self.strings = np.empty(0, f"S{length}")

    def repeats(self, anchors: np.ndarray, texts: list[bytes]) -> Iterator[np.ndarray]:
        """For each shard: (stretch, first byte, end) of runs of repeated bytes."""
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(texts):
            done = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, done + self.shard_bytes, "right")))
            found = self._shard(anchors[first:last], b"".join(texts[first:last]),
                                sizes[first:last])
            found[:, 0] += first
            yield found
            first = last

    def _shard(self, anchors: np.ndarray, body: bytes, sizes: np.ndarray) -> np.ndarray:
        text, length = np.frombuffer(body, np.uint8), self.length
        begin = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(sizes)), sizes)
        array = suffix_array(text, length)
        same = common_prefixes(text, array, length)
        inside = np.arange(len(text)) - begin[own] <= sizes[own] - length  # a whole string fits
        group = np.cumsum(~same) - 1
        # Stretches are in order, so a string's first occurrence has its least position.
        least = np.full(group[-1] + 1, len(text))
        usable = inside[array]
        np.minimum.at(least, group[usable], array[usable])
        repeated = np.zeros(len(text), bool)
        repeated[array[usable]] = array[usable] != least[group[usable]]
        rolling = np.lib.stride_tricks.sliding_window_view(text, length)

        def strings(at: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(rolling[at]).view(f"S{length}").reshape(-1)

        fresh = least[least < len(text)]  # a position for each different string, sorted by string
        if self.anchor == anchors[0] and len(self.strings):
            head = fresh[anchors[own[fresh]] == self.anchor]
            mine = strings(head)
            at = np.minimum(np.searchsorted(self.strings, mine), len(self.strings) - 1)
            repeated[head[self.strings[at] == mine]] = True
        tail = fresh[(anchors[own[fresh]] == anchors[-1]) & ~repeated[fresh]]
        kept = self.strings if self.anchor == anchors[-1] else self.strings[:0]
        more = strings(tail)
        self.strings = np.insert(kept, np.searchsorted(kept, more), more)
        self.anchor = anchors[-1]
        at = np.flatnonzero(repeated)
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] > at[:-1] + length) | (own[at[1:]] != own[at[:-1]])
        a = at[new]
        b = at[np.append(new[1:], True)] + length if len(at) else at
        return np.stack([own[a], a - begin[own[a]], b - begin[own[a]]], 1)


def _compare(rows: DataFrame, length: int) -> DataFrame:
    """Repeated bytes among different stretches of the same anchor."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = Shards(length)
        for batch in batches:
            if not batch.num_rows:
                continue
            id_, start = batch.column("id").to_numpy(), batch.column("start").to_numpy()
            for found in shards.repeats(batch.column("anchor").to_numpy(),
                                        batch.column("bytes").to_pylist()):
                k, a, b = found.T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(id_[k]), pa.array((start[k] + a).astype(np.int32)),
                     pa.array((start[k] + b).astype(np.int32))], ["id", "first", "end"])
    return rows.repartition("anchor").sortWithinPartitions("anchor", "id", "start").mapInArrow(
        run, "id long, first int, end int")


def _cut(docs: DataFrame, repeats: DataFrame, whole_characters: bool) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            kept, removed, spans = [], [], []
            for text, own in zip(texts_of(data, offsets), rows.column("repeats")):
                parts, at, gone, merged = [], 0, 0, []
                if own.is_valid:
                    firsts, ends = (np.sort(own.values.field(i).to_numpy()) for i in (0, 1))
                    # Between two runs, as many have ended as had begun.
                    new = np.append(True, firsts[1:] > ends[:-1])
                    merged = list(zip(firsts[new].tolist(), ends[np.append(new[1:], True)].tolist()))
                for a, b in merged:
                    if whole_characters:
                        while a < b and text[a] & 0xC0 == 0x80:
                            a += 1
                        while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
                            b -= 1
                    parts.append(text[at:a])
                    gone += b - a
                    at = b
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(gone)
                spans.append(len(merged))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("others"), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                schema.names)
    schema = T.StructType([docs.schema["id"], docs.schema["others"], *(
        T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
        T.StructField("kept", T.BinaryType())])
    per_doc = repeats.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("repeats"))
    return docs.join(per_doc, "id", "left").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, whole_characters: bool = False,
                   others: Sequence[str] = ()) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that are left.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    With ``whole_characters`` the runs shrink so that no character is cut. Null
    texts are empty; a null doc_id counts as the smallest. Rows that share a
    doc_id are taken for one document and lose the same places. The columns
    named in ``others`` come along; all others play no part.
    """
    least = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("id"), "text",
                       F.struct(F.lit(0).alias("__none"), *others).alias("others"))
    texts, tables = docs.select("id", "text"), InterimTables(docs.sparkSession, "repeats")
    found = tables.save("found", _collapse(_stretch_rows(texts, length)))
    copies = found.where("later").select(
        "id", F.col("start").alias("first"), (F.col("start") + F.col("count") + (length - 1))
        .alias("end"))
    compared = _compare(_fetch(texts, found.where("not later"), length), length)
    spans = tables.save("spans", copies.union(compared))
    tables.drop("found")
    return _cut(docs, spans, whole_characters).select(
        F.nullif("id", F.lit(least)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept",
        *(F.col("others")[c].alias(c) for c in others))


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))

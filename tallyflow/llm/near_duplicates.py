"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

1. One pass over the texts makes each document's set of word shingles, a digest
   of the set and its signature. Documents with equal sets become one class.
2. Classes that share a band of their signatures are candidates. A bucket never
   emits all its pairs: each member is compared with a few random pivots of its
   buckets, which joins most of a group into one component.
3. Members still outside their bucket's main component are compared with all of
   that component, and with the bucket's other outsiders. The sets of both sides are
   dealt to tasks in blocks, and a task returns links, never pairs to look at.
   Every link is confirmed on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.columns import (
    LOWER_BYTES, mix, text_slices, texts_by_id, window_hashes, word_hashes)
from tallyflow.operators.graphs import connected_components
from tallyflow.session import InterimTables

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: 32 bands of 4 slots miss a pair at a similarity of 0.75 once in 190,000 times.
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
#: Signatures keep one bit of each slot. A pair at 0.75 differs in 16 of 128 on average. Pivots
#: that differ in more than this are left to the comparison of outsiders, which misses none.
MAX_BITS = 36
#: Random members of a bucket that all others are compared with. Buckets of a group mostly share them.
PIVOTS = 4
#: Members of a component whose sets are compared in one task.
BLOCK_MEMBERS = 1000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS
                 ) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words make one shingle, none make none."""
    words, ends = word_hashes(data, offsets, LOWER_BYTES)
    hashes, sets = window_hashes(words, length), []
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        if b - a >= length:
            own = np.sort(hashes[a:b - length + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(window_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets


def super_minhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, a row for each set; all slots of an empty set are infinite.

    In step j every element puts j plus a random fraction into the j-th slot of
    its own random order of slots, where the least value stays. Values of later
    steps are larger, so a set is finished once all its slots are filled from
    earlier steps: large sets need a step or two. An element's order is drawn as
    far as needed, by remembering the swaps that led there.
    """
    least = np.full((len(sets), slots), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seed = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    swapped: list[np.ndarray] = []
    moved: list[np.ndarray] = []
    for j in range(slots):
        active = (least.max(1) >= j)[owner]
        if not active.any():
            break
        if not active.all():
            owner, seed = owner[active], seed[active]
            swapped, moved = [x[active] for x in swapped], [x[active] for x in moved]
        draw = mix(seed, np.uint64(2 * j + 1) * np.ones(1, np.uint64))
        fraction = (draw >> np.uint64(11)).astype(float) * 2.0 ** -53
        other = (j + (mix(draw, np.ones(1, np.uint64)) >> np.uint64(32)) % np.uint64(slots - j)
                 ).astype(np.int16)
        slot, here = other.copy(), np.full(len(other), j, np.int16)
        for at, value in zip(swapped, moved):
            np.copyto(slot, value, where=at == other)
            np.copyto(here, value, where=at == j)
        swapped.append(other)
        moved.append(here)
        np.minimum.at(least.reshape(-1), owner * slots + slot, fraction + j)
    return least


def sketch(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles, a digest of its set, its bands and one bit of each slot."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets)
            values = super_minhash(sets).view(np.uint64)
            bands = values[:, ::BAND_SLOTS]
            for k in range(1, BAND_SLOTS):
                bands = mix(bands, values[:, k::BAND_SLOTS])
            bands = mix(bands, np.arange(BANDS, dtype=np.uint64)[None, :])
            ones = np.ones(1, np.uint64)
            bits = np.packbits((mix(values, ones) >> np.uint64(40)).astype(np.uint8) & 1, axis=1)
            digest = [np.array([mix(s, k * ones).sum(dtype=np.uint64) for s in sets], np.uint64)
                      for k in (np.uint64(3), np.uint64(5))]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(d.view(np.int64)) for d in digest),
                 *(pa.array(b) for b in bits.copy().view(np.int64).T),
                 pa.FixedSizeListArray.from_arrays(
                     pa.array(np.ascontiguousarray(bands).view(np.int64).reshape(-1)), BANDS
                 ).cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "d1", "d2", "bits1", "bits2", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, d1 long, d2 long, bits1 long, "
                                "bits2 long, bands array<long>")


def _sets_in(rows: pa.RecordBatch, column: str) -> list[np.ndarray]:
    """The shingle set of each text in ``column``."""
    return [s for _, data, offsets in text_slices([rows], column)
            for s in shingle_sets(data, offsets)]


def similar(once: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The different pairs (a, b) of ``once`` whose whole sets share ``min_percent`` of their union or more.

    A text that is b in many pairs is sent once for each block of them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "x"):
            b = rows.column("b").to_numpy()
            new = np.concatenate([[True], b[1:] != b[:-1]])
            right, keep = _sets_in(rows.filter(pa.array(new)), "y"), []
            for x, at in zip(shingle_sets(data, offsets), (np.cumsum(new) - 1).tolist()):
                both = np.sort(np.concatenate([x, right[at]]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= min_percent * (len(both) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    blocks = once.groupBy("b").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    dealt = once.join(blocks, "b").select(
        "a", "b", F.pmod(F.xxhash64("a"), "blocks").alias("block"))
    left = dealt.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
    right = dealt.select("b", "block").distinct().join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
    return left.join(right, ["b", "block"]).select("a", "b", "x", "y").mapInArrow(
        run, "a long, b long")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """How many blocks the documents of each place fill."""
    return rows.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias(name))


def _similar_in_place(documents: DataFrame, members: DataFrame, texts: DataFrame, min_percent: int
                      ) -> DataFrame:
    """Links (a, b) of ``documents`` to ``members`` of the same place and another component.

    Both hold place, doc_id and component. They are dealt into blocks, and each
    two blocks meet in one task, which returns one link at most for each document
    and component.
    """
    def run(rows: pa.Table) -> pa.Table:
        asking = rows.column("asks").to_numpy()
        ids, groups = rows.column("doc_id").to_numpy(), rows.column("component").to_numpy()
        held = [s for part in rows.to_batches() for s in _sets_in(part, "text")]
        own = [held[i] for i in np.flatnonzero(~asking)]
        a, b = [], []
        if own:
            sizes, names, parts = np.array([len(s) for s in own]), ids[~asking], groups[~asking]
            owner, shingles = np.repeat(np.arange(len(own)), sizes), np.concatenate(own)
            order = np.argsort(shingles)
            shingles, owner = shingles[order], owner[order]
            for i in np.flatnonzero(asking):
                first = np.searchsorted(shingles, held[i])
                n = np.searchsorted(shingles, held[i], "right") - first
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                shared = np.bincount(owner[at], minlength=len(own))
                close = np.flatnonzero((parts != groups[i]) & (
                    100 * shared >= min_percent * (sizes + len(held[i]) - shared)))
                one_each = close[np.unique(parts[close], return_index=True)[1]]
                a += [ids[i]] * len(one_each)
                b += names[one_each].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    blocks = _blocks(documents, "asking").join(_blocks(members, "asked"), "place")

    def deal(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return rows.join(blocks, "place").select(
            "place", "doc_id", "component", F.pmod(F.xxhash64("doc_id"), own).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            F.lit(asks).alias("asks"))

    both = deal(documents, "asking", "asked", True).unionByName(
        deal(members, "asked", "asking", False))
    return (both.join(texts, "doc_id").groupBy("place", "asking", "asked")
            .applyInArrow(run, "a long, b long"))


def _distance(one: str, two: str) -> Column:
    """How many of the two signatures' bits differ."""
    return (F.bit_count(F.col(f"{one}.bits1").bitwiseXOR(F.col(f"{two}.bits1")))
            + F.bit_count(F.col(f"{one}.bits2").bitwiseXOR(F.col(f"{two}.bits2"))))


def _links(members: DataFrame, met: DataFrame, texts: DataFrame, min_percent: int,
           tables: InterimTables) -> DataFrame:
    """Confirmed links (a, b) that join all similar ``members`` of each band.

    ``met`` (a, b) holds the pivots that each document met.
    """
    links = tables.save("links", similar(met, texts, min_percent))
    groups = connected_components(links)
    # Members outside their bucket's main component still have to meet the others.
    placed = tables.save("placed", members.select("band", "doc_id").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")))
    main = (placed.groupBy("band", "component").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max(F.struct("n", "component")).alias("most"),
                                 F.count("*").alias("parts")).where("parts > 1"))
    outside = tables.save("outside", placed.join(main, "band").where("component != most.component")
                          .select("band", "doc_id", "component", F.col("most.component").alias("place"), "parts"))
    # Many bands have the same outsiders, who need to meet once.
    several = outside.where("parts > 2")
    names = several.groupBy("band").agg(F.bit_xor(F.xxhash64("doc_id")).alias("place"))
    columns = ["place", "doc_id", "component"]
    others = several.drop("place").join(names, "band").select(*columns).distinct()
    asking = outside.select(*columns).distinct().union(others)
    asked = placed.select(F.col("component").alias("place"), "doc_id", "component").distinct().union(others)
    return links.union(_similar_in_place(asking, asked, texts, min_percent))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest linked doc_id) and kept.

    Documents are linked when their sets of five-word shingles share
    ``min_percent`` of their union. ``kept`` marks one document of each
    component. Null and empty texts have no shingles, link with nothing and are
    kept. Rows that share a doc_id are one document: all of them are kept or
    none, and each gives a row. Columns other than doc_id and text play no part.
    """
    tables = InterimTables(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = tables.save("sketches", sketch(docs))
    some = sketches.where("n_shingles > 0")
    same = ["d1", "d2", "n_shingles"]
    classes = some.groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("bits1").alias("bits1"),
        F.first("bits2").alias("bits2"), F.first("bands").alias("bands"))
    members = tables.save("members", classes.select(
        "doc_id", "bits1", "bits2", F.explode("bands").alias("band"))
        .withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1").drop("n"))
    # Random by document alone, so that the buckets of one group choose the same ones.
    pivots = members.groupBy("band").agg(F.array(*[
        F.min_by(F.struct("doc_id", "bits1", "bits2"), F.xxhash64("doc_id", F.lit(k)))
        for k in range(PIVOTS)]).alias("p")).select("band", F.explode(F.array_distinct("p"))
                                                    .alias("p")).select("band", "p.*")
    met = tables.save("met", members.alias("m").join(pivots.alias("p"), "band")
                      .where((F.col("m.doc_id") != F.col("p.doc_id")) & (_distance("m", "p") <= MAX_BITS))
                      # A pivot met from both sides is one pair; the pivot that most meet is mostly b.
                      .select(F.col("m.doc_id").alias("a"), F.col("p.doc_id").alias("b")).distinct()
                      .groupBy(F.least("a", "b"), F.greatest("a", "b")).agg(
                          F.min(F.struct("a", "b")).alias("pair")).select("pair.*"))
    wanted = members.select("doc_id").distinct()
    with texts_by_id(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])) as texts:
        links = tables.save("all-links", _links(members, met, texts, min_percent, tables))
    components = connected_components(links).withColumnRenamed("node", "class")
    found = some.select("doc_id", *same).join(
        classes.select(*same, F.col("doc_id").alias("class")), same).join(
        components, "class", "left").select("doc_id", "n_shingles", F.coalesce(
            "component", "class").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    # Written, so that all tables behind it can go.
    result = tables.save("result", found.union(alone))
    tables.drop("sketches", "members", "met", "links", "placed", "outside", "all-links")
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

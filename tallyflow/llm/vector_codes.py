"""Vectors compressed to one byte a part, through codebooks that k-means improves.

Most distances are skipped by adaptive bounds. Each part keeps its entry, the
``b`` next closest ones with a lower bound each, in order, and one bound for
all others. When entries move, each bound is loosened by its own entry's move.
Then a part needs a look only at those entries whose bounds are not above the
distance to its own; if the last bound isn't either, at the whole codebook.
``b`` adapts to how many bounds the parts of a slice of rows needed. Bounds
are rounded down and moves up, so only whole numbers are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.vectors import as_bytes, as_numbers, means_by_code, scaled_vectors
from tallyflow.plans.tables import load
from tallyflow.session import InterimTables

#: Bounds are kept in 16 bits; a lower one is still right.
HIGHEST = (1 << 16) - 1


def _roots(squares: np.ndarray) -> np.ndarray:
    """Square roots rounded down, as bounds."""
    return np.minimum(np.sqrt(squares).astype(np.int64), HIGHEST)


def _nearest(parts: np.ndarray, book: np.ndarray, b: int):
    """Each part's closest entry, its distance, the next ``b`` and their bounds, and the last bound."""
    far = (parts ** 2).sum(axis=1)[:, None] - 2 * parts @ book.T + (book ** 2).sum(axis=1)
    k = len(book)
    ranked = far.astype(np.int64) * k + np.arange(k)  # ties go to the lower entry
    if b + 2 < k:
        ranked = np.partition(ranked, b + 1, axis=1)[:, :b + 2]
    ranked.sort(axis=1)
    bounds = _roots(ranked // k)
    last = bounds[:, b + 1] if b + 1 < k else np.full(len(parts), HIGHEST)
    return ranked[:, 0] % k, ranked[:, 0] // k, ranked[:, 1:b + 1] % k, bounds[:, 1:b + 1], last


def _review(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray,
            near: np.ndarray, low: np.ndarray, last: np.ndarray):
    """The same as :func:`_nearest` for parts with bounds from before the entries ``moved``.

    Also returns how many bounds each part needed; one more than it has means a full search.
    """
    k, b = len(book), near.shape[1]
    own = ((parts - book[code]) ** 2).sum(axis=1).astype(np.int64)
    last = np.maximum(last - moved.max(), 0)
    low = np.maximum(low - moved[near], 0)
    # From the back, each bound holds for its own entry and all behind it.
    low = np.minimum.accumulate(np.column_stack([low, last])[:, ::-1], axis=1)[:, ::-1]
    needed = (own[:, None] >= low ** 2).sum(axis=1)
    code, near, low, last = code.copy(), near.copy(), low[:, :b].copy(), last
    some = np.flatnonzero((needed > 0) & (needed <= b))
    if len(some):
        rivals = np.column_stack([code[some], near[some]])
        far = ((parts[some][:, None] - book[rivals]) ** 2).sum(axis=2).astype(np.int64)
        ranked = np.sort(far * k + rivals, axis=1)
        code[some], own[some], near[some] = ranked[:, 0] % k, ranked[:, 0] // k, ranked[:, 1:] % k
        low[some] = np.minimum(_roots(ranked[:, 1:] // k), last[some][:, None])
    full = np.flatnonzero(needed > b)
    if len(full):
        code[full], own[full], near[full], low[full], last[full] = _nearest(parts[full], book, b)
    return code, own, near, low, last, needed


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows that keep the same number of bounds."""
    sizes = np.diff(np.frombuffer(batch.column("near").cast(pa.large_binary()).buffers()[1], np.int64)[
        batch.column("near").offset:][:batch.num_rows + 1])
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
    for first, end in zip(cuts, cuts[1:]):
        yield batch.slice(first, end - first)


def _coder(books: np.ndarray, moved: np.ndarray | None):
    """Code each vector by ``books``; ``moved`` tells how far entries went since the last time."""
    n_parts, k, width = books.shape
    most, least = min(k // 4, k - 1), min(k // 8, k - 1)

    def code_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (s for batch in batches if batch.num_rows for s in _slices(batch)):
            vectors = as_numbers(rows.column("vector"), np.int32).astype(np.float64)
            n = len(vectors)
            if moved is not None:
                old_code = as_numbers(rows.column("code"), np.uint8).astype(np.int64)
                near, low, last = (as_numbers(rows.column(c), t).astype(np.int64).reshape(n, n_parts, -1)
                                   for c, t in (("near", np.uint8), ("low", np.uint16), ("last", np.uint16)))
            found, searched = [], np.zeros(n, np.int32)
            needed = np.zeros(0, np.int64)
            for p in range(n_parts):
                part = vectors[:, p * width:(p + 1) * width]
                if moved is None:
                    found.append(_nearest(part, books[p], most))
                    searched += 1
                else:
                    *one, used = _review(part, books[p], moved[p], old_code[:, p], near[:, p], low[:, p],
                                         last[:, p, 0])
                    found.append(one)
                    searched += used > near.shape[2]
                    needed = np.append(needed, used[used <= near.shape[2]])
            code, own, near, low, last = (np.stack(x, axis=1) for x in zip(*found))
            # Keep as many bounds as decided all but a twentieth of the parts that bounds decided.
            b = near.shape[2]
            if len(needed):
                b = min(b, max(least, int(np.quantile(needed, 0.95))))
            if b < near.shape[2]:
                last = low[:, :, b]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("label"), rows.column("vector"),
                 as_bytes(code.astype(np.uint8)), pa.array(own.sum(axis=1)),
                 as_bytes(near[:, :, :b].astype(np.uint8)), as_bytes(low[:, :, :b].astype(np.uint16)),
                 as_bytes(last.astype(np.uint16)),
                 pa.array(rows.column("searches").to_numpy() + searched)],
                ["id", "label", "vector", "code", "error", "near", "low", "last", "searches"])
    return code_rows


def compress_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                     label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256, dims: int = 64) -> DataFrame:
    """Each vector as one codebook entry for each of its ``parts`` equal parts.

    Components become floor(scale * x). Each part's codebook, of up to 256
    ``entries``, starts as that part of the vectors with the smallest keys, and
    moves ``rounds`` times to the mean of the parts coded by each entry,
    rounded down; unused entries stay. Ties go to the lower entry.

    Columns: the key, ``code`` (two hex digits for each part), ``error``
    (squared distances to the entries), ``label_error`` (errors added up over
    equal labels, nulls together), ``codebooks_sha256`` (of all entries'
    components, comma-joined) and ``searches`` (how many parts were compared
    with a whole codebook, over all rounds).

    Vectors that are null, of another length than ``dims``, or with a null, NaN
    or infinite component have no row. Repeated rows count each time, and null
    keys start no codebook before others. With fewer vectors than ``entries``
    codebooks are as small. An empty table gives an empty result. Other columns
    are ignored.
    """
    tables = InterimTables(table.sparkSession, "codes")
    ints = tables.save("vectors", scaled_vectors(table, vector, scale, dims, key, label)
                       .select(F.col(key).alias("id"), F.col(label).alias("label"), "vector"))
    first = ints.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    books = np.array([np.frombuffer(r[0], np.int32) for r in first], np.int64).reshape(
        len(first), parts, dims // parts).transpose(1, 0, 2)
    none = F.lit(b"")
    state = ints.select("id", "label", "vector", none.alias("code"), F.lit(0).cast("long").alias("error"),
                        none.alias("near"), none.alias("low"), none.alias("last"), F.lit(0).alias("searches"))
    moved = None
    for left in range(rounds, -1, -1):
        state = tables.save("state", state.mapInArrow(_coder(books.astype(np.float64), moved), state.schema))
        tables.drop("vectors")
        if left:
            means = means_by_code(state.select("vector", "code"),
                                  lambda b: as_numbers(b.column("code"), np.uint8), books)
            moved = np.ceil(np.sqrt(((means - books) ** 2).sum(axis=2))).astype(np.int64)
            books = means

    # Written first, so that its size decides how it is joined.
    errors = tables.save("labels", state.groupBy(F.col("label").alias("same")).agg(
        F.sum("error").alias("label_error")))
    names = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return state.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(key), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(names).alias("codebooks_sha256"), "searches")


def run_compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return compress_vectors(load(spark, folder, "embeddings"))

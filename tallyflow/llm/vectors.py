"""Vectors of whole numbers as bytes, and their sums by the group that each belongs to."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components up to this size keep all sums of squares exact in double precision.
LARGEST = 1 << 20


def as_bytes(rows: np.ndarray) -> pa.Array:
    """The numbers of each row as one binary value."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int64) * (rows.nbytes // max(1, len(rows)))
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [
        None, pa.py_buffer(ends), pa.py_buffer(rows)]).cast(pa.binary())


def as_numbers(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of one length as rows of numbers; the inverse of :func:`as_bytes`."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty((0, 0), kind)
    _, ends, body = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(body, np.uint8)[ends[0]:ends[-1]] if body else np.empty(0, np.uint8)
    return np.ascontiguousarray(body).view(kind).reshape(len(column), -1)


def scaled_vectors(table: DataFrame, vector: str, scale: int, dims: int, *keep: str) -> DataFrame:
    """The columns ``keep``, and ``vector``: floor(scale * component) as 32-bit numbers in bytes.

    Rows whose vector is null, has another length than ``dims``, or holds a
    null, NaN or infinite component are left out. Components whose scaled size
    exceeds a million end the job, since distances would no longer be exact.
    """
    names = [f"k{i}" for i in range(len(keep))]
    rows = table.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(vector).alias("vector"))

    def scaled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), dims))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            values = values.astype(np.float64).reshape(-1, dims)
            finite = np.isfinite(values).all(axis=1)
            values = np.floor(values[finite] * scale)
            if len(values) and np.abs(values).max() > LARGEST:
                raise ValueError(f"vector components must stay under {LARGEST / scale:g}")
            batch = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), as_bytes(values.astype(np.int32))],
                [*names, "vector"])

    types = [f"k{i} {rows.schema[n].dataType.simpleString()}" for i, n in enumerate(names)]
    return rows.mapInArrow(scaled, ", ".join([*types, "vector binary"])).select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], "vector")


def means_by_code(table: DataFrame, codes: Callable[[pa.RecordBatch], np.ndarray],
                  entries: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its vector parts, rounded down; unused ones stay.

    ``entries`` has the shape (parts, entries, components), and ``codes`` gives
    the entry of each part of a batch's vectors. Tasks add up their own rows
    first. Only the sums, as many as there are entries, come to the driver.
    """
    parts, k, width = entries.shape

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, parts * k), np.int64)
        for batch in batches:
            if batch.num_rows:
                values = as_numbers(batch.column("vector"), np.int32).reshape(-1, width)
                place = (codes(batch).reshape(-1, parts) + np.arange(parts) * k).ravel()
                total[width] += np.bincount(place, minlength=parts * k)
                for i in range(width):
                    total[i] += np.bincount(place, values[:, i], parts * k).astype(np.int64)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1).astype(np.int32)),
             pa.array(np.tile(np.arange(width + 1, dtype=np.int32), len(used))),
             pa.array(total[:, used].T.ravel())], ["entry", "component", "total"])

    sums = np.zeros((parts * k, width + 1), np.int64)
    for entry, component, total in table.mapInArrow(added, "entry int, component int, total long").groupBy(
            "entry", "component").agg(F.sum("total")).collect():
        sums[entry, component] = total
    sums = sums.reshape(parts, k, width + 1)
    count = sums[..., width:]
    return np.where(count > 0, sums[..., :width] // np.maximum(count, 1), entries)

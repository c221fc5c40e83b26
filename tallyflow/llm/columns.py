"""Arrow text columns as bytes, in slices of bounded size, and texts laid out by their ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyflow.session import InterimTables

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = bytes.maketrans(UPPER, LOWER)

#: Bytes that separate words: space and the controls from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, data, offsets) for runs of rows with about ``max_bytes`` of text.

    ``data`` holds the UTF-8 bytes of the rows' texts one after the other, and
    ``offsets`` where each begins, with the end of the last. A null text is
    empty; a longer text gets a slice of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        _, where, body = texts.buffers()
        ends = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(body, np.uint8) if body else np.empty(0, np.uint8)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
            yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last


def texts_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
    """The single texts of a slice."""
    body, ends = data.tobytes(), offsets.tolist()
    for a, b in zip(ends, ends[1:]):
        yield body[a:b]


def count_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each two offsets."""
    where = np.flatnonzero(flags)
    return np.diff(np.searchsorted(where, offsets))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two arrays of 64-bit hashes, in which their order counts."""
    z = a * np.uint64(0x9E3779B97F4A7C15)
    z ^= z >> np.uint64(32)
    z += b
    z *= np.uint64(0xD6E8FEB86659FD93)
    z ^= z >> np.uint64(29)
    return z


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` items; shorter input gives none."""
    whole, power, step, at = None, items, 1, 0
    while step <= length:
        if length & step:
            n = max(0, len(items) - at - step + 1)
            whole = power[at:at + n].copy() if whole is None else mix(whole[:n], power[at:at + n])
            at += step
        power = mix(power[:max(0, len(power) - step)], power[step:])
        step *= 2
    return whole[:max(0, len(items) - length + 1)]


#: A random 64-bit value for each byte, and an odd factor and its inverse modulo 2**64.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_FACTOR = 0x5851F42D4C957F2D
_powers = np.ones((2, 1), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """The first ``n`` powers of the factor, and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_FACTOR, -1, 1 << 64)
        _powers = np.stack([np.cumprod(np.concatenate(
            [np.ones(1, np.uint64), np.full(size - 1, f, np.uint64)])) for f in (_FACTOR, inverse)])
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a slice, and where each text's words begin (and end).

    The same word has the same hash in every process. ``lower`` maps bytes
    before hashing, such as A-Z to a-z.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = inside[1:] != inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True  # texts end words too
    both = cut & inside[1:] & inside[:-1]
    starts = np.flatnonzero(inside[1:] & (edge | both))
    ends = np.flatnonzero(inside[:-1] & (edge | both))
    values = _BYTE_VALUES if lower is None else _BYTE_VALUES[lower]
    powers = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[0, :len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers[1][starts]
    hashes ^= hashes >> np.uint64(31)
    return hashes, np.searchsorted(starts, offsets)


LOWER_BYTES = np.frombuffer(ASCII_LOWER, np.uint8)


@contextmanager
def texts_by_id(docs: DataFrame, key: str = "doc_id") -> Iterator[DataFrame]:
    """The rows of ``docs`` as a table bucketed by ``key``, which goes with the context.

    Joins on the key then leave the texts where they lie, and only the other side travels.
    """
    spark = docs.sparkSession
    tables = InterimTables(spark, "texts")
    path = tables.path("texts")
    name, buckets = path.rsplit("/", 1)[1].replace("-", "_"), int(
        spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartition(buckets, key).write.format("parquet").option("path", path)
     .option("compression", "zstd").bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
        tables.drop("texts")

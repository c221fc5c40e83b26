"""Probability of documents under a subword language model learned from the corpus.

A word's probability sums over all its cuts into pieces of an existing vocabulary.
Words that the corpus has are pieces as well, with their discounted share of all
words; what the discount leaves is spread by the cuts into smaller pieces. A
document's probability is the product over its words and its end, so each
different word is worked out once, not each occurrence:

1. One pass replaces the words of a block of documents by numbers. The block's
   different words go into buckets by hash, packed into one value per bucket.
2. Each bucket sums its words' counts over all blocks. Expected uses of the
   pieces give the vocabulary its weights.
3. Each bucket returns counts and probabilities to the blocks, where the documents
   add them up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.columns import ASCII_LOWER, text_slices, texts_of
from tallyflow.llm.lattice import Lattice, vocabulary
from tallyflow.session import scratch_dir

VOCABULARY_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 8 << 20
#: Times the pieces' weights are learned anew from their expected uses.
ROUNDS = 2
#: The pieces' counts are summed in so many parts.
PARTS = 16

BLOCK_SCHEMA = ("block long, bucket int, words binary, counts binary, doc_ids array<long>, "
                "held_out array<boolean>, sizes binary, tokens binary")


def held_out(doc_id: Column) -> Column:
    """Documents never learned from: a checksum of the id leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def number_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Blocks of documents as word numbers, and their different words by bucket.

    A row with a bucket has the block's words of that bucket, space-separated,
    and their counts in documents that are not held out. A row without one has
    the documents: ids, lengths in words, and each word's place among the
    block's words, bucket after bucket.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("words", pa.binary()),
                            ("counts", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                            ("held_out", pa.list_(pa.bool_())), ("sizes", pa.binary()),
                            ("tokens", pa.binary())])
        for rows, data, offsets in text_slices(batches, max_bytes=BLOCK_BYTES):
            words, sizes = [], []
            for text in texts_of(data, offsets):
                own = text.translate(ASCII_LOWER).split()
                words += own
                sizes.append(len(own))
            different = list(dict.fromkeys(words))
            bucket = np.fromiter(map(crc32, different), np.int64, len(different)) % buckets
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            numbers = dict(zip(different, place.tolist()))
            tokens = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            held = rows.column("held_out")
            learned = np.repeat(~held.to_numpy(zero_copy_only=False), sizes)
            counts = np.bincount(tokens[learned], minlength=len(order)).astype(np.int32)
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            out = [{"block": block, "doc_ids": rows.column("doc_id").to_pylist(),
                    "held_out": held.to_pylist(), "sizes": np.array(sizes, np.int32).tobytes(),
                    "tokens": tokens.tobytes()}]
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[b]:ends[b + 1]]
                out.append({"block": block, "bucket": b,
                            "words": b" ".join([different[i] for i in own.tolist()]),
                            "counts": counts[ends[b]:ends[b + 1]].tobytes()})
            block += 1
            yield pa.RecordBatch.from_pylist(out, schema)

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
                       "text").mapInArrow(run, BLOCK_SCHEMA)


def _bucket_counts(rows: pa.Table) -> tuple[dict[bytes, int], np.ndarray, list[np.ndarray]]:
    """A bucket's words with their numbers, their counts, and each row's words as numbers."""
    numbers: dict[bytes, int] = {}
    places, counts = [], []
    for words, own in zip(rows.column("words"), rows.column("counts")):
        words = words.as_py().split(b" ")
        for w in words:
            numbers.setdefault(w, len(numbers))
        places.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        counts.append(np.frombuffer(own.as_py(), np.int32))
    total = np.bincount(np.concatenate(places), np.concatenate(counts), len(numbers))
    return numbers, total, places


def _piece_counts(lattice: Lattice) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        numbers, total, _ = _bucket_counts(rows)
        seen = np.flatnonzero(total)
        words = list(numbers)
        # Each word counts once, for the pieces are needed for words that are new or rare.
        used = lattice.expected_counts([words[i] for i in seen.tolist()], np.ones(len(seen)))
        used = np.concatenate([used, [total.sum(), len(seen), (total == 1).sum(),
                                      (total == 2).sum()]])
        parts = np.array_split(used, PARTS)
        return pa.table({"part": np.arange(PARTS), "used": pa.array(
            [p.tobytes() for p in parts], pa.binary())})
    return run


def _sum_parts(rows: pa.Table) -> pa.Table:
    used = sum(np.frombuffer(u.as_buffer(), np.float64) for u in rows.column("used"))
    return pa.table({"part": rows.column("part")[:1],
                     "used": pa.array([used.tobytes()], pa.binary())})


def _word_scores(lattice: Lattice, n_tokens: int, discount: float, rest: float
                 ) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        numbers, total, places = _bucket_counts(rows)
        score = np.logaddexp(
            np.log(np.maximum(total - discount, 1e-300) / max(n_tokens, 1)),
            np.log(rest) + lattice.log_probabilities(list(numbers)))
        return pa.table({
            "block": rows.column("block"), "bucket": rows.column("bucket"),
            "counts": pa.array([total[p].astype(np.int64).tobytes() for p in places], pa.binary()),
            "scores": pa.array([score[p].tobytes() for p in places], pa.binary())})
    return run


def _document_sums(n_tokens: int, n_different: int, n_ends: int, end_score: float
                   ) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")

        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(words.column(name).to_pylist()), kind)

        counts, scores = column("counts", np.int64), column("scores", np.float64)
        sizes = np.frombuffer(docs.column("sizes")[0].as_py(), np.int32)
        tokens = np.frombuffer(docs.column("tokens")[0].as_py(), np.int32)
        text = np.repeat(np.arange(len(sizes)), sizes)

        def per_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values[tokens], len(sizes))

        share = n_tokens + n_different + 1
        return pa.table({
            "doc_id": docs.column("doc_ids").combine_chunks().flatten(),
            "held_out": docs.column("held_out").combine_chunks().flatten(),
            "n_tokens": sizes.astype(np.int64) + 1,
            "n_known": per_doc(counts > 0).astype(np.int64) + (n_ends > 0),
            "train_tokens": np.full(len(sizes), n_tokens),
            "base_score": per_doc(np.log10((counts + 1) / share)) + np.log10((n_ends + 1) / share),
            "score": per_doc(scores / np.log(10)) + end_score / np.log(10)})
    return run


def score_documents(docs: DataFrame, vocabulary_path: str, rounds: int = ROUNDS) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the text's words, A-Z lower-cased, and
    its end; ``base_score`` that of a plain word model with one added to each
    count. Both learn from all documents that are not held out. A null or empty
    text is an end alone. Repeated rows are counted, and returned, as often as
    they come; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "word-blocks")
    number_words(docs, int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(path)
    blocks = spark.read.parquet(path)
    words = blocks.where("bucket is not null").select("block", "bucket", "words", "counts")
    texts = blocks.where("bucket is null").select("block", "doc_ids", "held_out", "sizes", "tokens")
    n_ends = texts.agg(F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()[0] or 0
    pieces, chances = vocabulary(vocabulary_path)
    log_chances, n_words, n_different, once, twice = np.log(chances), 0, 0, 0, 0
    for _ in range(rounds):
        # A number for each piece of the vocabulary, and four more.
        rows = words.groupBy("bucket").applyInArrow(
            _piece_counts(Lattice(pieces, log_chances)), "part long, used binary").groupBy(
            "part").applyInArrow(_sum_parts, "part long, used binary").collect()
        used = np.frombuffer(b"".join(r["used"] for r in sorted(rows)), np.float64)
        if len(used):
            n_words, n_different, once, twice = (int(n) for n in used[-4:])
        weights = 0.01 + (used[:-4] if len(used) else np.zeros(len(pieces)))
        log_chances = np.log(weights / weights.sum())
    n_tokens = n_words + n_ends
    discount = (once + 1) / (once + 2 * twice + 2)
    # With nothing learned, all words are left to the pieces, and an end is as likely as not.
    rest = discount * n_different / n_tokens if n_different else 0.5
    scored = words.groupBy("bucket").applyInArrow(
        _word_scores(Lattice(pieces, log_chances), n_tokens, discount, rest),
        "block long, bucket int, counts binary, scores binary")
    end_score = float(np.log(n_ends / n_tokens if n_ends else 0.5))
    n_different += n_ends > 0
    return texts.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(
        _document_sums(n_tokens, n_different, n_ends, end_score),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                           os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

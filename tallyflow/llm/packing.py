"""Packing documents into training sequences of a fixed length.

Tokenising runs over the whole texts in one pass and leaves a small row for each
piece of a document. Those rows are dealt to tasks of bounded size, and each task
packs its share online: a piece goes to the open sequence it fills best, and when
too many are open the fullest one closes.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.columns import text_slices, texts_of
from tallyflow.session import checkpoint_root

END_ID = 1
SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
#: Sequences' worth of tokens in one packing task.
TASK_SEQUENCES = 8192

TOKENIZER_FILE = "word_bpe_49k.json"


class WordEncoder:
    """Token ids of texts, for tokenizers that never join words across white space.

    Words repeat far more often than they are new, so their ids (as little-endian
    32-bit numbers) are kept, up to ``max_words`` words. Plain lower-case words go
    straight to the tokenizer's model, and trailing punctuation is looked up by
    itself; anything else takes the tokenizer's full path.
    """

    TAIL = b".,;:!?#$%&*"
    #: A byte of UTF-8 as the character that stands for it in a byte-level vocabulary.
    BYTE_CHARS = {b: 256 + i for i, b in enumerate(
        b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}

    def __init__(self, path: str, max_words: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def _full(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return self._packed(ids)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: bytes) -> bytes:
        if b"<|" in word:  # may name a special token
            return self._full(word)
        stem = word.rstrip(self.TAIL)
        if stem and len(stem) < len(word) and (stem[-1:].isalpha() or stem[-1] >= 128):
            text = stem.decode()
            if text.lower()[-1].isalpha():  # lower case may end in a mark
                tail = word[len(stem):]
                if tail not in self.known:
                    self.known[tail] = self._full(tail)
                return (self.known.get(stem) or self._word(stem)) + self.known[tail]
        text = word.decode().lower()
        if text.isalpha() and max(text) <= "\xff":
            chars = text.encode().decode("latin-1").translate(self.BYTE_CHARS)
            return self._packed([t.id for t in self.tokenizer.model.tokenize(chars)])
        return self._full(word)

    def encode(self, text: bytes) -> bytes:
        """The text's ids, four bytes each."""
        words = (text if b"<|" in text else text.lower()).split()
        known = self.known
        if len(known) > self.max_words:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def encoder_for(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file; later tasks find it warm."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS
                 ) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length and ids_crc32.

    A document is its ids and then one end id; a null or empty text is the end
    id alone. Only documents longer than ``max_tokens`` are cut, into pieces of
    that length and a rest. ``tokenizer_path`` must name a file that every
    executor has.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for rows, data, offsets in text_slices(batches):
            out: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(texts_of(data, offsets)):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    out.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *rest = (pa.array(x, pa.int64()) for x in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(row), rest[0].cast(pa.int32()), *rest[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenSequences:
    """Sequences still being filled, found by free space through the bits of one number."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES):
        self.size, self.most = size, most
        self.bits = 0  # bit f is set while a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}
        self.n_open = self.n_made = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.bits &= ~(1 << free)
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, sequence = self.size, self.n_made
            self.n_made += 1
        if free > length:
            self.by_free.setdefault(free - length, []).append(sequence)
            self.bits |= 1 << (free - length)
            self.n_open += 1
        return sequence, self.size - free


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS,
                open_sequences: int = OPEN_SEQUENCES, task_sequences: int = TASK_SEQUENCES
                ) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    The pieces are dealt out by a hash of document and piece, so each task gets
    a mixture of lengths and one long document spreads over tasks. Repeated
    rows are packed as often as they come. No piece may be longer than
    ``max_tokens``.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(tokens / (max_tokens * task_sequences)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenSequences(max_tokens, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows:
                places = [bins.place(n) for n in batch.column("length").to_pylist()]
                sequence, offset = (pa.array(x, pa.int64()) for x in zip(*places))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pc.add(sequence, first), offset],
                    [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(
        F.xxhash64("doc_id", "piece")).mapInArrow(run, schema + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS
                   ) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece, with its place in a sequence.

    The rows of the pieces (a few numbers each) are written to the shared
    checkpoint folder, so that texts are tokenised once. An empty table gives
    an empty result; columns other than doc_id and text play no part.
    """
    checkpoint_root(docs.sparkSession)
    return pack_pieces(token_pieces(docs, tokenizer_path, max_tokens).checkpoint(), max_tokens)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

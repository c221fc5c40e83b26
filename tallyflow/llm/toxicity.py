"""Toxicity of documents, judged on text whose disguised words are restored first.

Writers hide insults behind digits and signs ("1d10t"), spaces ("i d i o t") and
repetition ("idiooot"). A disguised word is a lattice of characters that could be
meant; the path that a character model finds likeliest (Viterbi) is the restored
word. In a row of single characters the path also decides where words end. Words and word
beginnings are weighted by how much more often they occur in toxic documents, and small boosted
trees turn a document's weights into a score.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.boosting import Trees, fit_trees
from tallyflow.llm.columns import text_slices, texts_of

#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Log-probability of writing a look-alike, a repeated letter, a sign between letters, or a
#: sign that could have been a look-alike.
SWAP, REPEAT, STRAY, STRAY_LOOKALIKE = -1.0, -2.5, -0.5, -6.0
#: Log-probability that a spaced-out word is none of the common words.
UNCOMMON = -3.0

EDGE = ".,;:!?#$%&*\"'()[]{}<>|-_~`/\\"
LETTERS_ONLY = re.compile(r"[^\W\d_]+")
TRIPLE = re.compile(r"(.)\1\1")
#: A letter, then at least one look-alike or sign, then another letter; or a look-alike in front.
MIXED = re.compile(r"[^\W\d_][^\w\s]*[0-9@$!|+(€*._\-][^\s]*[^\W\d_]|^[0-9@$!|+(€][^\s]*[^\W\d_]")
#: Single characters in a row that are read as spaced-out words.
SPACED = 3

STEMS = range(4, 9)
MIN_DOCS = 4
#: The character model learns from words that at least this share of all documents has. A text of n
#: different words has at most n of them, so there are at most n / COMMON_SHARE for an average n.
COMMON_SHARE = 5e-5
MODEL_ROWS = 20_000
FEATURES = {"best": 1, "tokens": 1, "kinds": 1, "sum": 1, "share": 1, "log_words": 0}


@dataclass
class CharacterModel:
    """Smoothed character trigrams of common words; ``^`` begins and ``$`` ends a word.

    ``words`` gives in how many documents each of them occurs. Each counts once in the trigrams.
    """

    words: dict[str, int]
    counts: Counter[str] = field(default_factory=Counter)
    _sorted: list[str] = field(default_factory=list)
    _known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for word in filter(LETTERS_ONLY.fullmatch, self.words):
            padded = f"^^{word}$"
            for i in range(3, len(padded) + 1):
                for k in (3, 2, 1):
                    self.counts[padded[i - k:i]] += 1
                    self.counts["#" + padded[i - k:i - 1]] += 1

    def chance(self, context: str, char: str) -> float:
        """Log-probability of ``char`` after two characters."""
        gram = context + char
        if gram not in self._known:
            p = 1e-4
            for k in (2, 1, 0):  # from single characters to trigrams
                total = self.counts.get("#" + context[k:], 0)
                p = (self.counts.get(gram[k:], 0) + 2 * p) / (total + 2)
            self._known[gram] = log(p)
        return self._known[gram]

    def restore(self, word: str) -> str:
        """The likeliest plain word behind ``word``."""
        paths = {("^^", ""): (0.0, "")}  # last two characters and last one read -> best path
        for char in word:
            following: dict[tuple[str, str], tuple[float, str]] = {}

            def reach(state: tuple[str, str], score: float, text: str) -> None:
                if state not in following or following[state][0] < score:
                    following[state] = (score, text)

            for (context, read), (score, text) in paths.items():
                if char == read:
                    reach((context, read), score + REPEAT, text)
                if char.isalpha():
                    options = ((char, 0.0),)
                else:
                    options = tuple((c, SWAP) for c in LOOKALIKES.get(char, ""))
                    if char.isdigit():  # one that looks like no letter stands for itself
                        options = options or ((char, 0.0),)
                    else:
                        reach((context, read), score + (STRAY_LOOKALIKE if options else STRAY),
                              text)
                for meant, cost in options:
                    reach((context[1] + meant, char),
                          score + cost + self.chance(context, meant), text + meant)
            paths = following
        return max((score + self.chance(context, "$"), text)
                   for (context, _), (score, text) in paths.items())[1]

    def split(self, run: str) -> list[str]:
        """The likeliest words behind characters that all stand apart."""
        run = run.lower()
        if not any(map(str.isalpha, run)):
            return [run]
        if len(self._sorted) != len(self.words):
            self._sorted = sorted(self.words)
        total = log(sum(self.words.values()) or 1)

        def begins_word(text: str) -> bool:
            at = bisect_left(self._sorted, text)
            return at < len(self._sorted) and self._sorted[at].startswith(text)

        # A path is (score, words before, letters of this word). Its state is whether the word is
        # a common one, the letters that matter for what follows, and the last character read.
        paths: dict[tuple[bool, str, str], tuple[float, tuple | None, str]] = {}
        ended: tuple[float, tuple | None] = (0.0, None)
        for char in run:
            paths[True, "", ""] = (*ended, "")
            paths[False, "^^", ""] = (ended[0] + UNCOMMON, ended[1], "")
            following: dict[tuple[bool, str, str], tuple[float, tuple | None, str]] = {}
            lookalikes = LOOKALIKES.get(char, "")
            options = [(char, 0.0)] if char.isalpha() or char.isdigit() and not lookalikes else [
                (c, SWAP) for c in lookalikes]
            for (common, tail, read), (score, before, text) in paths.items():
                steps = []
                if char == read:
                    steps.append((tail, read, score + REPEAT, text))
                if not char.isalpha() and not char.isdigit():
                    steps.append((tail, read, score + (STRAY_LOOKALIKE if options else STRAY), text))
                for meant, cost in options:
                    if not common:
                        steps.append((tail[1] + meant, char,
                                      score + cost + self.chance(tail, meant), text + meant))
                    elif begins_word(text + meant):
                        steps.append((text + meant, char, score + cost, text + meant))
                for tail_after, last, reached, letters in steps:
                    state = common, tail_after, last
                    if state not in following or following[state][0] < reached:
                        following[state] = reached, before, letters
            paths = following
            ended = max(((score + (log(self.words[text]) - total if common else
                                   self.chance(tail, "$")), (before, text))
                         for (common, tail, _), (score, before, text) in paths.items()
                         if not common or text in self.words), key=lambda end: end[0])
        found, rest = [], ended[1]
        while rest:
            rest, text = rest
            found.append(text)
        return [w for w in reversed(found) if w]


def plain_word(word: str, model: CharacterModel | None) -> str:
    """``word`` in lower case without signs around it; restored if it looks disguised."""
    word = word.lower()
    bare = word.strip(EDGE)
    if LETTERS_ONLY.fullmatch(bare) and not TRIPLE.search(bare):
        return bare
    if model and (TRIPLE.search(bare) or MIXED.search(word.rstrip(EDGE))):
        return model.restore(word.rstrip(EDGE))
    return bare


def join_spaced(words: list[bytes], model: CharacterModel | None = None) -> list[bytes]:
    """``words`` and the words behind each run of ``SPACED`` or more single characters.

    Without a model a run is one word.
    """
    short = np.fromiter(map(len, words), np.int64, len(words)) <= 2  # bytes: one character
    runs = np.flatnonzero(np.diff(np.concatenate([[0], short, [0]])))
    more = []
    for a, b in zip(runs[::2].tolist(), runs[1::2].tolist()):
        if b - a >= SPACED:
            run: list[str] = []
            for w in [*words[a:b], b"--"]:
                char = w.decode()
                if len(char) == 1:
                    run.append(char)
                else:
                    if len(run) >= SPACED:
                        joined = "".join(run)
                        more += [w.encode() for w in (model.split(joined) if model else [joined])]
                    run = []
    return words + more if more else words


def word_keys(word: str) -> list[str]:
    """What a word is weighted by: itself and its beginnings."""
    return ["=" + word, *(word[:k] for k in STEMS if len(word) > k)] if word else []


@dataclass
class ToxicityModel:
    characters: CharacterModel
    weights: dict[str, float]
    trees: Trees | None = None
    _known: dict[bytes, float] = field(default_factory=dict)

    def weight(self, word: bytes) -> float:
        keys = word_keys(plain_word(word.decode(), self.characters))
        return max((self.weights.get(k, 0.0) for k in keys), default=0.0)

    def features(self, text: bytes) -> list[float]:
        words = join_spaced(text.split(), self.characters)
        known = self._known
        if len(known) > 500_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.weight(word)
        found = Counter(w for w in words if known[w] > 0)
        weights = [known[w] for w in found]
        n = sum(found.values())
        return [max(weights, default=0.0), n, len(found), sum(weights), n / max(1, len(words)),
                log(1 + len(words))]


def held_out(doc_id: Column) -> Column:
    """Documents never learned from: a checksum of the id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _document_counts(docs: DataFrame, keys_of: Callable[[str], list[str]]) -> DataFrame:
    """Per key of their words: in how many toxic and in how many other documents it occurs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            plain: dict[bytes, str] = {}
            words: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(texts_of(data, offsets), rows.column("toxic").to_pylist()):
                own = set(text.split())
                plain |= {w: plain_word(w.decode(), None) for w in own.difference(plain)}
                words[toxic > 0].update({plain[w] for w in own})
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for side in (0, 1):
                for word, n in words[side].items():
                    for key in keys_of(word):
                        counts[side][key] += n
            keys = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64())
                                                for c in counts)], ["key", "clean", "toxic"])
    return docs.select("text", "toxic").mapInArrow(
        run, "key string, clean long, toxic long").groupBy("key").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def common_words(docs: DataFrame) -> dict[str, int]:
    """In how many documents each common word occurs, over all that are not held out."""
    docs = docs.where(~held_out(F.col("doc_id"))).select("text", F.lit(0).alias("toxic"))
    least = max(MIN_DOCS, COMMON_SHARE * docs.count())
    return {r["key"]: r["clean"] for r in _document_counts(docs, lambda w: [w] if w else [])
            .where(F.col("clean") >= least).orderBy("key").collect()}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MODEL_ROWS
                       ) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents that are not held out.

    The limit is for labels only: how words are spelled is learned from all documents.
    Three fifths of them give the weights of words, the others the trees, so the
    trees see weights as reliable as on new text. Only text is looked at. Without
    both kinds of labels every document scores 0.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    known = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    for_words = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5)) < 3
    sizes = sample.where(for_words).agg(F.count_if(F.col("toxic") > 0),
                                             F.count_if(F.col("toxic") <= 0)).first()
    ratio = F.log(((F.col("toxic") + 0.1) / (sizes[0] + 1)) / (
        (F.col("clean") + 0.5) / (sizes[1] + 1)))
    weighted = _document_counts(known.where(for_words), word_keys).where(
        F.col("toxic") >= MIN_DOCS).withColumn("ratio", ratio).where("ratio > 1").collect()
    words = {r["key"][1:]: r["clean"] + r["toxic"] for r in weighted if r["key"][0] == "="}
    model = ToxicityModel(CharacterModel(words | common_words(docs)),
                          {r["key"]: r["ratio"] for r in weighted})
    seen = _features(known.where(~for_words), model, ["toxic"]).orderBy("doc_id", "toxic").toPandas()
    if seen["toxic"].nunique() > 1:
        model.trees = fit_trees(seen[list(FEATURES)].to_numpy(float),
                                (seen["toxic"] > 0).to_numpy(float), list(FEATURES.values()))
    return model


def _features(docs: DataFrame, model: ToxicityModel, others: list[str]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            values = np.array([model.features(t) for t in texts_of(data, offsets)], float)
            score = model.trees.predict(values) if model.trees else np.zeros(len(values))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(rows.column(c) for c in others), pa.array(score),
                 *(pa.array(np.ascontiguousarray(v)) for v in values.T)],
                ["doc_id", *others, "score", *FEATURES])
    schema = ["doc_id long", *(f"{c} int" for c in others), "score double",
              *(f"{f} double" for f in FEATURES)]
    return docs.select("doc_id", "text", *others).mapInArrow(run, ", ".join(schema))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Per row: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    Null and empty texts are scored as texts without words. Repeated rows give
    repeated results, and other columns play no part.
    """
    return _features(docs.select(F.col("doc_id").cast("long"), "text"), model, []).select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).withColumn("held_out", held_out(F.col("doc_id")))

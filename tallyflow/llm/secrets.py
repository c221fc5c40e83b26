"""Passwords, tokens and keys in documents, found by what they are assigned to.

Fixed patterns find the plain cases. Besides, each text is read as source or
configuration: every ``name = value``, ``name: value`` and the like becomes a
definition with its literals and the earlier names that it uses. Names then
pass their sensitivity on to what they are made of, so in ::

    part = "9fK2-xQ7b"
    db_password = part + "Lm4-Tz0p"

both literals are secrets. A literal is judged by the most sensitive name that
it reaches and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.columns import text_slices, texts_of
from tallyflow.plans.tables import load

#: Kinds of findings, in the order in which those of one place are listed.
KINDS = ("assign", "access", "hex", "literal")

# Only the length of the second group, not the pattern, decides which matches of ASSIGN stay.
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    rb"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")

#: A name and the sign that gives it a value. A value on the next line must be in quotes.
TARGET = re.compile(rb"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'\]]*+[ \t]*+(?::=|=>|=|:)(?![=:/])"""
                    rb"""[ \t]*+(?:\r?\n\s*+(?=["']))?""")
#: One part of a value: text in quotes, the use of a name, or a bare word that is no call.
PART = re.compile(rb"""[A-Za-z@]{0,2}"((?:[^"\\\n]|\\.)*+)"|[A-Za-z@]{0,2}'((?:[^'\\\n]|\\.)*+)'"""
                  rb"""|\$\{?([A-Za-z_][\w.]*+)\}?|([^\s"'`,;()<>\[\]{}+]++)(?![(\[])""")
#: What stands between parts of one value: a sign that joins them, or nothing before a quote.
JOINT = re.compile(rb"""[ \t]*+(?:(?:\+|\.{1,2})[ \t]*+|(?=["']))""")

#: How much each word of a name says that its value is secret; words add up. Negative ones name
#: things about secrets.
WORDS = {
    "password": 1, "passwd": 1, "pwd": 1, "passphrase": 1, "passcode": 1, "secret": 1, "token": 1,
    "credential": 1, "credentials": 1, "apikey": 1, "auth": 0.5, "bearer": 0.5, "pass": 0.5,
    "key": 0.4, "private": 0.4, "encryption": 0.4, "signing": 0.4, "api": 0.3, "access": 0.3,
    "client": 0.1, "count": -1, "length": -1, "size": -1, "limit": -1, "type": -1, "name": -1,
    "file": -1, "path": -1, "url": -1, "field": -1, "label": -1, "hint": -1, "expiry": -1,
    "public": -1}
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Values that stand for a secret instead of being one.
STAND_IN = re.compile(r"(?i)change.?me|example|placeholder|your|dummy|redacted|<|\{\{|\$\{|%s|\*\*\*|x{4}"
                      r"|^(?:none|null|true|false|undefined)$")


def sensitivity(name: str) -> float:
    """0 to 1: how surely a value with this name is secret."""
    return min(1.0, max(0.0, sum(WORDS.get(w.lower(), 0) for w in WORD.findall(name))))


def randomness(value: str, quoted: bool) -> float:
    """0 to 1: how much a value looks like a secret, by the bits that its characters carry.

    0 for values of under 6 characters, stand-ins, text with spaces, and bare
    words without a digit or sign, which prose is full of.
    """
    if len(value) < 6 or STAND_IN.search(value) or re.search(r"\s", value) or (
            not quoted and value.isalpha()):
        return 0.0
    n = len(value)
    bits = -sum(c * math.log2(c / n) for c in Counter(value).values())
    return 0.5 + min(bits, 64) / 128 if bits else 0.0


def secret_literals(text: bytes, least: float = 0.6) -> list[tuple[int, int]]:
    """Where literals stand that reach a sensitive name; ``least`` is the score from which one counts."""
    latest, definitions, at = {}, [], 0
    while target := TARGET.search(text, at):
        at, quotes, words, uses = target.end(), [], [], []
        while part := PART.match(text, at):
            name = part[3] or part[4]
            if name in latest:
                uses.append(latest[name])
            elif not part[3]:
                (words if name else quotes).append(part.span(part.lastindex))
            at = part.end()
            joint = JOINT.match(text, at)
            if not joint:
                break
            at = joint.end()
        latest[target[1]] = len(definitions)
        # Beside text in quotes, a bare word is a name that the text doesn't define.
        definitions.append((target[1], quotes or words, uses, bool(quotes)))
    found, reached = [], [0.0] * len(definitions)
    # Values only use earlier definitions, so one pass from the end carries every name back.
    for i in range(len(definitions) - 1, -1, -1):
        name, literals, uses, quoted = definitions[i]
        score = max(reached[i], sensitivity(name.decode()))
        for used in uses:
            reached[used] = max(reached[used], score)
        if score >= least and literals:
            value = b"".join(text[a:b] for a, b in literals).decode()
            if score * randomness(value, quoted) >= least:
                found += [span for span in literals if span[0] < span[1]]
    return found


def spans_of(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every finding in bytes, in order.

    A literal is left out if a pattern's match already covers all of it.
    """
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if b"=" in text or b":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        known, covered = sorted(spans, reverse=True), 0
        for a, b in sorted(set(secret_literals(text))):
            while known and known[-1][0] <= a:
                covered = max(covered, known.pop()[2])
            if covered < b:
                spans.append((a, 3, b))
    return sorted(spans)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each document and its ``secrets``: kind, start and end, in order of their places.

    Places count code points, and the end is the first after the secret. Kinds
    are those of ``KINDS``; findings of different kinds can overlap, but a
    ``literal`` is listed only if no match of a fixed pattern covers it.

    A null or empty text has no secrets. Repeated rows and null keys are judged
    like any row, and other columns are ignored.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found, kinds, starts, ends = [0], [], [], []
            for body in texts_of(data, offsets):
                spans = spans_of(body)
                if spans:
                    first, kind, last = np.array(spans).T
                    if not body.isascii():
                        points = np.flatnonzero(np.frombuffer(body, np.uint8) & 0xC0 != 0x80)
                        first, last = np.searchsorted(points, first), np.searchsorted(points, last)
                    kinds += [KINDS[k] for k in kind]
                    starts += first.tolist()
                    ends += last.tolist()
                found.append(len(kinds))
            each = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int64()),
                                               pa.array(ends, pa.int64())], ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.ListArray.from_arrays(pa.array(found, pa.int32()), each)],
                ["key", "secrets"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(search, f"key {kind}, secrets array<struct<kind string, start long, end long>>") \
        .withColumnRenamed("key", key)


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of each kind of pattern, and all spans as ``kind:start:end``, comma-joined."""
    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return find_secrets(load(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"),
        count("literal"))

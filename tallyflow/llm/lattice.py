"""A unigram vocabulary of word pieces, summed over all ways to cut a word into them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from tallyflow.llm.columns import _BYTE_VALUES, _power_tables

#: Stands in front of every word, as in the pieces that can begin one. No word contains it.
MARK = b" "


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a sentencepiece model and their chances by its own scores.

    The scores are ranks (0, -1, -2, ...), so chances fall as one over the rank.
    Single bytes are pieces too, which gives every word at least one cut. Pieces
    of several words and control symbols are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    chances: dict[bytes, float] = {bytes([b]): 0.0 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                or MARK in piece[1:]):
            chances[piece] = 1 / (3 - model.get_score(i))
    least = min(c for c in chances.values() if c) / 10
    pieces = list(chances)
    weights = np.array([max(c, least) for c in chances.values()])
    return pieces, weights / weights.sum()


class Lattice:
    """All cuts of words into pieces, for many words of one length at a time."""

    def __init__(self, pieces: Sequence[bytes], log_chances: np.ndarray):
        self.longest = max(map(len, pieces))
        powers = _power_tables(self.longest + 1)[0]
        keys = np.array([(_BYTE_VALUES[np.frombuffer(p, np.uint8)] * powers[:len(p)]).sum(
            dtype=np.uint64) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.number = keys[order], order
        self.chances = np.append(log_chances, -np.inf)

    @staticmethod
    def by_length(words: Sequence[bytes], most: int = 1 << 19
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(indexes, bytes) of the words with their marks, as tables of bounded size."""
        groups = defaultdict(list)
        for i, w in enumerate(words):
            groups[len(w) + 1].append(i)
        for length, members in groups.items():
            step = max(1, most // length)
            for a in range(0, len(members), step):
                part = members[a:a + step]
                body = b"".join(MARK + words[i] for i in part)
                yield np.array(part), np.frombuffer(body, np.uint8).reshape(-1, length)

    def edges(self, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(from, to, piece number or -1 for each word) for every stretch, by its end."""
        length = table.shape[1]
        powers, inverse = _power_tables(length + 1)
        sums = np.zeros((length + 1, len(table)), np.uint64)
        np.cumsum(_BYTE_VALUES[table.T] * powers[:length, None], axis=0, out=sums[1:])
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                key = (sums[end] - sums[start]) * inverse[start]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                if found.any():
                    yield start, end, np.where(found, self.number[at], -1)

    def forward(self, table: np.ndarray, edges: list | None = None) -> np.ndarray:
        """Log-probability of everything up to each place, summed over all cuts."""
        total = np.full((table.shape[1] + 1, len(table)), -np.inf)
        total[0] = 0
        for start, end, piece in self.edges(table) if edges is None else edges:
            total[end] = np.logaddexp(total[end], total[start] + self.chances[piece])
        return total

    def log_probabilities(self, words: Sequence[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability, over all cuts."""
        out = np.empty(len(words))
        for members, table in self.by_length(words):
            out[members] = self.forward(table)[-1]
        return out

    def expected_counts(self, words: Sequence[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used by ``counts`` of ``words``, over all cuts by their weight."""
        used = np.zeros(len(self.chances))
        for members, table in self.by_length(words):
            edges = list(self.edges(table))
            before = self.forward(table, edges)
            after = np.full_like(before, -np.inf)
            after[-1] = 0
            for start, end, piece in sorted(edges, key=lambda e: (-e[1], -e[0])):
                through = self.chances[piece] + after[end]
                share = np.exp(before[start] + through - before[-1]) * counts[members]
                used += np.bincount(piece + (piece < 0) * len(used), share, len(used))[:len(used)]
                after[start] = np.logaddexp(after[start], through)
        return used[:-1]

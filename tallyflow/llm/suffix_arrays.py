"""Suffix arrays in numpy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np

#: Positions in one array, so that two ranks and an index fit one 64-bit number.
MAX_BYTES = 1 << 21
_BITS = 21


def packed_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; the text is followed by zeros."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = padded[:len(text)].astype(np.uint64)
    for k in range(1, 8):
        out = out << np.uint64(8) | padded[k:k + len(text)]
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of what follows them, for ``depth`` bytes at least.

    Suffixes are first grouped by their first bytes. Each round then sorts only
    the members of groups of two or more, by the group of the suffix that begins
    where their known part ends, which doubles the known part.
    """
    n = len(text)
    if n > MAX_BYTES:
        raise ValueError(f"a suffix array takes at most {MAX_BYTES} bytes")
    known = (64 - _BITS) // 8
    key = packed_bytes(text) >> np.uint64(64 - 8 * known)
    order = np.sort(key << np.uint64(_BITS) | np.arange(n, dtype=np.uint64))
    array = (order & np.uint64((1 << _BITS) - 1)).astype(np.int64)
    new = np.ones(n, bool)
    new[1:] = (order[1:] >> np.uint64(_BITS)) != (order[:-1] >> np.uint64(_BITS))
    # A group's number is its first place in the array; beyond the text lies group 0.
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    group = np.zeros(n + 1, np.int64)
    group[array] = first
    places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(places) and known < depth:
        members = array[places]
        own = group[members]
        following = group[np.minimum(members + known, n)] + (members + known < n)
        order = np.sort((own << 2 * _BITS) + (following << _BITS) + np.arange(len(places)))
        members = members[order & ((1 << _BITS) - 1)]
        array[places] = members
        pair = order >> _BITS
        new = np.ones(len(places), bool)
        new[1:] = pair[1:] != pair[:-1]
        first = np.maximum.accumulate(np.where(new, places, 0))
        group[members] = first
        places = places[~(new & np.append(new[1:], True))]
        known *= 2
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, depth: int) -> np.ndarray:
    """For each place of the suffix array, whether it shares ``depth`` bytes with the one before.

    Kasai's rule: if a suffix shares n bytes with its neighbour and the next
    suffix's neighbour is that neighbour's next, they share n - 1. So bytes are
    compared only where a run of such pairs begins, for as long as the run can
    use them.
    """
    n = len(text)
    before = np.full(n, -1)
    before[array[1:]] = array[:-1]
    starts = np.ones(n, bool)
    starts[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0)
    run = np.flatnonzero(starts)
    length = np.diff(np.append(run, n))
    need = length + depth
    shared = np.zeros(len(run), np.int64)
    packed = packed_bytes(text)
    active = np.flatnonzero(before[run] >= 0)
    while len(active):
        a, b = run[active] + shared[active], before[run[active]] + shared[active]
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
        differ = packed[a] ^ packed[b]
        same = np.where(differ == 0, 8, 7 - np.floor(np.log2(
            np.maximum(differ, np.uint64(1)).astype(np.float64))).astype(np.int64) // 8)
        # Rounding up to a power of two can only occur just below it.
        off = (same < 8) & (differ >> (np.uint64(8) * (7 - np.minimum(same, 7)).astype(np.uint64))
                            == 0)
        same += off
        shared[active] = np.minimum(shared[active] + same, n - np.maximum(
            run[active], before[run[active]]))
        active = active[(same == 8) & (shared[active] < need[active])]
    each = np.repeat(shared, length) - (np.arange(n) - np.repeat(run, length))
    return each[array] >= depth

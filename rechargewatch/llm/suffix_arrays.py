"""Suffix arrays by induced sorting, in numpy.

Suffixes are classified as smaller or larger than their right neighbours.  The
leftmost smaller ones cut the text into substrings, whose order follows from an
induced pass; named by that order they form a shorter text, which is ranked in
turn.  From the sorted leftmost-smaller suffixes two passes over the letters
induce the order of all others.  Work goes letter by letter over whole arrays
instead of suffix by suffix.
"""

from __future__ import annotations

import numpy as np


def _ranked(names: np.ndarray) -> np.ndarray:
    """The suffix order of a short text over a large alphabet, by doubling ranks."""
    rank, reach = names.astype(np.int64), 1
    while True:
        after = np.full(len(rank), -1, dtype=np.int64)
        after[:-reach] = rank[reach:]
        key = rank * (rank.max() + 2) + after + 1
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1 or reach >= len(rank):
            return order
        reach *= 2


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    letters = int(text.max()) + 1

    def split(at: np.ndarray) -> list[np.ndarray]:
        letter = text[at]
        order = np.argsort(letter, kind="stable")
        return np.split(at[order], np.searchsorted(letter[order], np.arange(1, letters)))

    def sweep(kind: np.ndarray, order: range, starters: list[np.ndarray]) -> list[np.ndarray]:
        """Suffixes of one kind by letter, each found through its right neighbour."""
        found: list[list[np.ndarray]] = [[] for _ in range(letters)]
        for letter in order:
            wave = np.concatenate(found[letter]) if found[letter] else np.zeros(0, np.int64)
            own = [wave]
            while len(wave):  # runs of one letter
                wave = wave[wave > 0] - 1
                wave = wave[kind[wave] & (text[wave] == letter)]
                own.append(wave)
            found[letter] = own
            scanned = np.concatenate([*own, starters[letter]])
            left = scanned[scanned > 0] - 1
            left = left[kind[left] & (text[left] != letter)]
            if len(left):
                for other, part in enumerate(split(left)):
                    if len(part):
                        found[other].append(part)
        return [np.concatenate(f) if f else np.zeros(0, np.int64) for f in found]

    larger = sweep(~smaller, range(letters), split(seeds))
    # From the right: within a letter, smaller suffixes stand behind larger ones.
    backwards = [part[::-1] for part in larger]
    behind = sweep(smaller, range(letters - 1, -1, -1), backwards)
    # No suffix stands right of the end, so the passes don't find it; it comes first.
    return np.concatenate([[len(text) - 1], *[x for a, b in zip(larger, behind) for x in (a, b[::-1])]])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` (small non-negative numbers), in order."""
    if len(text) < 2:
        return np.arange(len(text))
    text = np.append(text.astype(np.int64) + 1, 0)  # an end smaller than everything
    differs = np.flatnonzero(text[:-1] != text[1:])
    after = differs[np.searchsorted(differs, np.arange(len(text) - 1))]
    smaller = np.append(text[after] < text[after + 1], True)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(starts) > 1:
        rough = _induce(text, smaller, starts)
        is_start = np.zeros(len(text), dtype=bool)
        is_start[starts] = True
        rough = rough[is_start[rough]]
        names = np.zeros(len(text), dtype=np.int64)
        names[rough] = np.concatenate([[0], np.cumsum(_differ(text, starts, rough))])
        starts = starts[_ranked(names[starts])]
    return _induce(text, smaller, starts)[1:]


def _differ(text: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether neighbours in ``order`` begin different substrings between starts."""
    ends = np.append(starts[1:] + 1, len(text))
    length = np.zeros(len(text), dtype=np.int64)
    length[starts] = ends - starts
    a, b = order[:-1], order[1:]
    differ = length[a] != length[b]
    same, offset = np.flatnonzero(~differ), 0
    while len(same):
        other = text[a[same] + offset] != text[b[same] + offset]
        differ[same[other]] = True
        offset += 1
        same = same[~other & (length[a[same]] > offset)]
    return differ


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position of the text, how much its suffix shares with the one sorted before it.

    Only where the letters to the left differ must suffixes be compared; each
    other position shares one letter less than the position before it.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.arange(n)
    compare = np.flatnonzero((before <= 0) | (at == 0) | (text[at - 1] != text[before - 1]))
    shared = np.zeros(n, dtype=np.int64)
    active, offset = compare[before[compare] >= 0], 0
    while len(active):
        active = active[np.maximum(active, before[active]) + offset < n]
        active = active[text[active + offset] == text[before[active] + offset]]
        offset += 1
        shared[active] = offset
    reach = np.full(n, -1, dtype=np.int64)
    reach[compare] = shared[compare] + compare
    known = compare[np.searchsorted(compare, at, side="right") - 1]
    return np.maximum(reach[known] - at, 0)

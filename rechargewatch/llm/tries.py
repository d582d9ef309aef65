"""A trie of number sequences in two arrays, built and walked with whole numpy arrays.

The child of state ``s`` by digit ``d`` is ``base[s] + d`` if ``parent`` of that
place is ``s``.  Numbers are read as three digits of eight bits, so that a state has
256 children at most and states pack well.
"""

from __future__ import annotations

import numpy as np

DIGITS = (16, 8, 0)
MOST_NUMBERS = 1 << 24


class Trie:
    """Recognises the rows of ``sequences``, an array of numbers from 1 to ``MOST_NUMBERS - 1``."""

    def __init__(self, sequences: np.ndarray) -> None:
        self.base = np.zeros(256, dtype=np.int32)
        self.parent = np.full(256, -1, dtype=np.int32)
        rng = np.random.default_rng(len(sequences))
        state = np.zeros(len(sequences), dtype=np.int64)
        used = 1  # place 0 is the root
        for column in range(sequences.shape[1]):
            for shift in DIGITS:
                digit = sequences[:, column] >> shift & 255
                edges, of_row = np.unique(state << 8 | digit, return_inverse=True)
                place, used = self._place(edges >> 8, edges & 255, used, rng)
                state = place[of_row]
        #: The row of ``sequences`` that ends in a state, or -1.
        self.row = np.full(len(self.base), -1, dtype=np.int32)
        self.row[state] = np.arange(len(sequences))

    def _place(self, source: np.ndarray, digit: np.ndarray, used: int, rng: np.random.Generator) -> tuple[np.ndarray, int]:
        """Finds a place for every edge: all states try one at random, those that meet another try again."""
        place = np.zeros(len(source), dtype=np.int64)
        left = np.arange(len(source))
        while len(left):
            nodes, of_edge, size = np.unique(source[left], return_inverse=True, return_counts=True)
            room = 256 + 2 * int(np.minimum(size**2, 256).sum())
            self.base = np.concatenate([self.base, np.zeros(max(0, used + room + 256 - len(self.base)), np.int32)])
            self.parent = np.concatenate([self.parent, np.full(len(self.base) - len(self.parent), -1, np.int32)])
            start = rng.integers(used, used + room, len(nodes))
            spot = start[of_edge] + digit[left]
            self.parent[spot] = nodes[of_edge]
            lost = np.bincount(of_edge, self.parent[spot] != nodes[of_edge], len(nodes)) > 0
            self.parent[spot[lost[of_edge] & (self.parent[spot] == nodes[of_edge])]] = -1
            self.base[nodes[~lost]] = start[~lost]
            kept = ~lost[of_edge]
            place[left[kept]] = spot[kept]
            left, used = left[~kept], used + room + 256
        return place, used

    def advance(self, state: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The states after one more number each; -1 for those that leave the trie."""
        for shift in DIGITS:
            place = self.base[state] + (number >> shift & 255)
            state = np.where((state >= 0) & (self.parent[place] == state), place, -1)
        return state

"""Longest common prefixes of suffixes, from a sorted sample of them.

The sampled positions form a difference cover: for any two positions some small step
leads from both to sampled ones. So only the sampled suffixes are sorted; a
query compares the few items before they meet the sample and looks up the rest as the minimum
of a range of neighbouring suffixes' common prefixes.
"""

from __future__ import annotations

import numpy as np

# Residues modulo STEP whose differences give every residue.
STEP = 16
COVER = np.array([0, 1, 2, 5, 8])

_SLOT = np.full(STEP, -1)
_SLOT[COVER] = np.arange(len(COVER))
_SAMPLED = _SLOT >= 0
# Steps from residues a and b to where both are sampled.
_MEET = np.array([[next(d for d in range(STEP) if _SAMPLED[(a + d) % STEP] and _SAMPLED[(b + d) % STEP]) for b in range(STEP)] for a in range(STEP)])


class CommonPrefixes:
    """Answers for many pairs of positions at once how many items from there on agree.

    ``items`` are small whole numbers. ``first[t]`` to ``first[t + 1]`` is text ``t``; its last item
    must occur nowhere else, so that no prefix passes the end of a text. Both positions of a
    pair lie in one text.
    """

    def __init__(self, items: np.ndarray, first: np.ndarray):
        self.items = np.concatenate([items, np.zeros(2 * STEP, items.dtype)])
        blocks = -(-len(items) // STEP)
        at = (np.arange(blocks)[:, None] * STEP + COVER).ravel()
        at = at[at < len(items)]
        text = np.searchsorted(first, at, "right")
        levels, order = self._sort(at, text)
        self.place = np.empty(len(at), np.int64)
        self.place[order] = np.arange(len(at))
        self.table = self._minima(self._neighbours(at, text, order, levels), int(np.bincount(text, minlength=1).max()))

    def _sort(self, at: np.ndarray, text: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Order of the sampled suffixes, text by text, and their ranks by 1, 2, 4... windows of STEP items."""
        bits = max(int(self.items.max()).bit_length(), 1)
        per = 63 // bits
        keys = []
        for a in range(0, STEP, per):
            key = np.zeros(len(at), np.int64)
            for k in range(a, min(a + per, STEP)):
                key = (key << bits) | self.items[at + k]
            keys.append(key)
        keys = [text, *keys]
        order = np.lexsort(keys[::-1])
        new = np.ones(len(at), bool)
        new[1:] = np.logical_or.reduce([np.diff(k[order]) != 0 for k in keys])
        levels, ahead = [], len(COVER)
        while True:
            # A rank is the place of the first of all suffixes that are equal so far.
            begin = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
            rank = np.empty(len(at), np.int64)
            rank[order] = begin
            levels.append(rank)
            tied = np.flatnonzero(~new | ~np.append(new[1:], True))
            if not len(tied):
                return levels, order
            # As far ahead in the sample lies the suffix that follows the compared windows.
            some = order[tied]
            follow = np.where(some + ahead < len(at), rank[np.minimum(some + ahead, len(at) - 1)], -1)
            by = np.lexsort([follow, begin[tied]])
            order[tied] = some[by]
            new[tied[1:]] |= (np.diff(follow[by]) != 0) & (np.diff(tied) == 1)
            ahead *= 2

    def _neighbours(self, at: np.ndarray, text: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sorted suffix with the one before it; 0 between texts."""
        shared = np.zeros(len(at), np.int64)
        here = np.flatnonzero(text[order[1:]] == text[order[:-1]]) + 1
        a, b = order[here - 1], order[here]
        for level in range(len(levels) - 1, -1, -1):
            # Equal windows end before the last item of the text, so there is a next one.
            same = levels[level][a] == levels[level][b]
            shared[here[same]] += STEP << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        i, j = at[order[here - 1]] + shared[here], at[order[here]] + shared[here]
        shared[here] += self._compare(i, j, np.full(len(i), STEP))
        return shared

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Agreeing items from each pair on, by looking at no more than ``most`` of them."""
        found = np.zeros(len(i), np.int64)
        open_ = np.arange(len(i))
        for k in range(int(most.max(initial=0))):
            open_ = open_[most[open_] > k]
            open_ = open_[self.items[i[open_] + k] == self.items[j[open_] + k]]
            if not len(open_):
                break
            found[open_] += 1
        return found

    @staticmethod
    def _minima(shared: np.ndarray, longest: int) -> list[np.ndarray]:
        """Minima of every run of 1, 2, 4... entries, up to the suffixes of one text."""
        table = [shared]
        while 2 << (len(table) - 1) <= longest:
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Agreeing items from ``i`` and from ``j`` on; ``i`` and ``j`` differ."""
        steps = _MEET[i % STEP, j % STEP]
        found = self._compare(i, j, steps)
        met = np.flatnonzero(found == steps)
        if len(met):
            a, b = i[met] + steps[met], j[met] + steps[met]
            a, b = (self.place[x // STEP * len(COVER) + _SLOT[x % STEP]] for x in (a, b))
            low, high = np.minimum(a, b) + 1, np.maximum(a, b)
            level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
            for k in np.unique(level):
                some = level == k
                row = self.table[k]
                found[met[some]] += np.minimum(row[low[some]], row[high[some] + 1 - (1 << int(k))])
        return found

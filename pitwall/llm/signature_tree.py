"""Linking similar sets with a signature tree.

Each set is a bitmap of its hashed members. Four neighbouring nodes make a node
above, with the OR of their bitmaps and the range of their sizes. The tree is
walked against itself from the top: a pair of nodes is left out when even the
largest overlap that its bitmaps allow is too small for any two sets below it,
or when all sets below it are linked already. What remains is compared exactly.
"""

from __future__ import annotations

import numpy as np

BITS, FAN = 1 << 14, 4
#: Node pairs that are compared at a time.
PAIRS = 4096


class SignatureTree:
    """A tree over sorted arrays of distinct 64-bit hashes, none empty."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([x.size for x in sets])
        maps = np.zeros((len(sets), BITS // 8), np.uint8)
        for row, own in zip(maps, sets, strict=True):
            bits = (own % np.uint64(BITS)).astype(np.int64)
            np.bitwise_or.at(row, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        # Members that share a bit with another one may overlap without showing in the bitmaps.
        hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FAN)
            _, low, high, hidden = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def possible(self, level: int, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below the node pairs may share ``percent`` of their union."""
        maps, low, high, hidden = self.levels[level]
        shared = np.bitwise_count(maps[one] & maps[other]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[one], hidden[other])
        most = np.minimum(shared, np.minimum(high[one], high[other]))
        sizes = percent * np.maximum(low[one], low[other]) <= 100 * np.minimum(high[one], high[other])
        return sizes & ((100 + percent) * most >= percent * (low[one] + low[other]))

    def link(self, percent: int) -> np.ndarray:
        """For each set the first one that it reaches by links of at least ``percent``."""
        root = np.arange(len(self.sets))
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, one, other = waiting.pop()
            width = FAN**level
            low, high = (f.reduceat(root, np.arange(0, root.size, width)) for f in (np.minimum, np.maximum))
            open_ = np.maximum(high[one], high[other]) != np.minimum(low[one], low[other])
            one, other = one[open_], other[open_]
            alive = self.possible(level, one, other, percent)
            one, other = one[alive], other[alive]
            if not level:
                for a, b in zip(one.tolist(), other.tolist(), strict=True):
                    if root[a] != root[b] and similar(self.sets[a], self.sets[b], percent):
                        first, last = sorted((root[a], root[b]))
                        root[root == last] = first
                continue
            steps = np.arange(FAN)
            down = [np.repeat(FAN * one, FAN * FAN) + np.tile(np.repeat(steps, FAN), one.size)]
            down.append(np.repeat(FAN * other, FAN * FAN) + np.tile(steps, one.size * FAN))
            below = len(self.levels[level - 1][0])
            valid = (down[1] < below) & ((down[0] < down[1]) if level == 1 else (down[0] <= down[1]))
            one, other = down[0][valid], down[1][valid]
            # The closest nodes come last, so they are taken first and link what they can.
            order = np.argsort(one - other, kind="stable")
            for part in np.array_split(order, 1 + order.size // PAIRS):
                waiting.append((level - 1, one[part], other[part]))
        return root


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    if one.size > other.size:
        one, other = other, one
    at = np.minimum(np.searchsorted(other, one), other.size - 1)
    shared = np.count_nonzero(other[at] == one)
    return 100 * shared >= percent * (one.size + other.size - shared)

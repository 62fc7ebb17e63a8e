"""How far two places of a sequence read alike, for many pairs of places at once.

Only the suffixes that start at the places of a difference cover are sorted: residues modulo
``BLOCK`` chosen so that every difference of two residues occurs. Any two places therefore
reach two covered ones after the same few steps. A query compares these steps directly, looks
up the common length of the two sorted suffixes as a minimum over their neighbours' common
lengths (kept in a table for ranges of each power of two), and compares the rest of a block.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo BLOCK is the difference of two numbers of COVER.
BLOCK = 31
COVER = np.array([0, 1, 3, 8, 12, 18])


def _steps_to_cover() -> np.ndarray:
    """Fewest steps after which places with two given residues are both covered."""
    covered = np.isin(np.arange(BLOCK), COVER)
    one, other, step = np.ogrid[:BLOCK, :BLOCK, :BLOCK]
    return (covered[(one + step) % BLOCK] & covered[(other + step) % BLOCK]).argmax(axis=2)


STEPS = _steps_to_cover()


class CommonExtension:
    """Common extensions to the right in ``codes``, an array of numbers that are not negative."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate([codes.astype(np.int32), np.full(2 * BLOCK, -1, np.int32)])
        covered = np.flatnonzero(np.isin(np.arange(len(codes)) % BLOCK, COVER))
        self.place = np.full(len(codes) + BLOCK, len(covered))  # the last number stands for the end
        self.place[covered] = np.arange(len(covered))
        levels = self._sorted_levels(covered)
        self.rank = levels[-1][0]
        order = np.argsort(self.rank[:-1])
        one, other = order[:-1], order[1:]
        common = np.zeros(len(one), np.int32)
        for level in range(len(levels) - 1, -1, -1):
            ranks, following = levels[level]
            same = ranks[one] == ranks[other]
            common += same << level
            one, other = np.where(same, following[one], one), np.where(same, following[other], other)
        self.least = [common]
        while 2 ** len(self.least) <= len(common):
            last, width = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-width], last[width:]))

    def _sorted_levels(self, covered: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ranks of the covered places by their next 1, 2, 4... blocks, until all differ, each
        with the place that follows these blocks."""
        blocks = np.lib.stride_tricks.sliding_window_view(self.codes, BLOCK)[covered]
        ranks = np.unique(np.ascontiguousarray(blocks).view(f"V{4 * BLOCK}").ravel(), return_inverse=True)[1]
        levels, width = [], BLOCK
        while True:
            ranks = np.append(ranks, -1)
            following = np.append(self.place[np.minimum(covered + width, len(self.place) - 1)], len(covered))
            levels.append((ranks, following))
            if len(covered) < 2 or ranks.max() == len(covered) - 1:
                return levels
            ranks = np.unique((ranks[:-1] * (len(covered) + 1) + ranks[following[:-1]] + 1), return_inverse=True)[1]
            width *= 2

    def _compare(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal codes from each pair of places on, ``most`` at the utmost."""
        length, open_ = np.zeros(len(one), np.int64), np.arange(len(one))
        for step in range(BLOCK):
            open_ = open_[most[open_] > step]
            open_ = open_[self.codes[one[open_] + step] == self.codes[other[open_] + step]]
            if not len(open_):
                break
            length[open_] = step + 1
        return length

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many codes from there on are equal."""
        steps = STEPS[one % BLOCK, other % BLOCK]
        length = self._compare(one, other, steps)
        far = np.flatnonzero(length == steps)
        one, other = one[far] + steps[far], other[far] + steps[far]
        low, high = self.rank[self.place[one]], self.rank[self.place[other]]
        low, high = np.minimum(low, high), np.maximum(low, high)
        inside = low >= 0  # otherwise one of them is the end
        blocks = np.zeros(len(far), np.int64)
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        for power in np.unique(level[inside]):
            here = np.flatnonzero(inside & (level == power))
            least = self.least[power]
            blocks[here] = np.minimum(least[low[here]], least[high[here] - 2**power])
        one, other = one + BLOCK * blocks, other + BLOCK * blocks
        length[far] += BLOCK * blocks + self._compare(one, other, np.full(len(far), BLOCK))
        return length

"""A compact trie of word pairs: Elias-Fano sequences and quantised probabilities.

The first level holds the contexts, the second their successors. Both are ascending, and so
are the pointers from a context to its first successor; each is kept as an Elias-Fano
sequence, which needs about two bits more per value than the distance between values has.
Every level is an array in one file, and a trie opened from it is memory-mapped.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np

#: Step between two stored base-10 logarithms of a probability; they are 0 to -13.
STEP = 1 / 5000


def quantise(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-logs / STEP), 0, 65535).astype(np.uint16)


class EliasFano:
    """Random access to ascending integers. The low bits of each are packed; the high bits
    are written in unary, as gaps between set bits."""

    def __init__(self, width: int, low: np.ndarray, high: np.ndarray):
        self.width, self.low, self.high = np.uint64(width), low, high
        self.before = np.cumsum(np.bitwise_count(high), dtype=np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = max(1, len(values))
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if len(values) else 0
        places = np.arange(len(values), dtype=np.uint64)
        low = np.zeros(len(values) * width // 64 + 2, np.uint64)
        part, bit = values & np.uint64((1 << width) - 1), places * np.uint64(width)
        np.bitwise_or.at(low, (bit >> np.uint64(6)).astype(np.int64), part << (bit & np.uint64(63)))
        over = (bit & np.uint64(63)) + np.uint64(width) > 64
        np.bitwise_or.at(low, (bit[over] >> np.uint64(6)).astype(np.int64) + 1, part[over] >> (np.uint64(64) - (bit[over] & np.uint64(63))))
        marks = ((values >> np.uint64(width)) + places).astype(np.int64)
        bits = np.zeros((int(marks[-1]) // 64 + 1 if len(marks) else 1) * 64, np.uint8)
        bits[marks] = 1
        return cls(width, low, np.packbits(bits, bitorder="little").view(np.uint64))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, places, side="right")
        bits = self.high[word]
        rest = places - (self.before[word] - np.bitwise_count(bits))
        mark = word.astype(np.uint64) << np.uint64(6)
        for half in (32, 16, 8, 4, 2, 1):  # halve the word until one bit is left
            half = np.uint64(half)
            lower = np.bitwise_count(bits & ((np.uint64(1) << half) - np.uint64(1))).astype(np.int64)
            up = rest >= lower
            rest = rest - np.where(up, lower, 0)
            bits = np.where(up, bits >> half, bits)
            mark += np.where(up, half, np.uint64(0))
        bit = places.astype(np.uint64) * self.width
        first, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        next_bits = np.where(shift > 0, self.low[first + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        part = ((self.low[first] >> shift) | next_bits) & ((np.uint64(1) << self.width) - np.uint64(1))
        return ((mark - places.astype(np.uint64)) << self.width) | part


def search(sequence: EliasFano, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sequence[low:high], or -1. Only searches that are still
    open take part in a step, so short ranges are done at once."""
    found, active = np.full(len(wanted), -1), np.flatnonzero(low < high)
    low, high = low.astype(np.int64), high.astype(np.int64)
    while len(active):
        middle = (low[active] + high[active]) // 2
        value = sequence[middle]
        equal, less = value == wanted[active], value < wanted[active]
        found[active[equal]] = middle[equal]
        low[active[less]] = middle[less] + 1
        high[active[~less]] = middle[~less]
        active = active[~equal & (low[active] < high[active])]
    return found


class PairTrie:
    """Looks up contexts, and successors relative to their context."""

    NAMES = ("contexts", "pointers", "successors")

    def __init__(self, parts: dict[str, np.ndarray]):
        self.count, self.sequences = int(parts["count"][0]), {
            name: EliasFano(int(parts[f"{name}_width"][0]), parts[f"{name}_low"], parts[f"{name}_high"]) for name in self.NAMES}
        self.context_logs, self.successor_logs = parts["context_logs"], parts["successor_logs"]

    @classmethod
    def write(cls, folder: str, contexts: np.ndarray, pointers: np.ndarray, successors: np.ndarray,
              context_logs: np.ndarray, successor_logs: np.ndarray) -> PairTrie:
        """``successors`` are 32-bit keys, ascending within each context; context i has those
        from pointers[i] to pointers[i + 1]."""
        rank = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(pointers))
        parts = {"count": np.array([len(contexts)]), "context_logs": quantise(context_logs), "successor_logs": quantise(successor_logs)}
        for name, values in zip(cls.NAMES, (contexts, pointers.astype(np.uint64), (rank << np.uint64(32)) | successors)):
            made = EliasFano.of(values)
            parts |= {f"{name}_width": np.array([int(made.width)]), f"{name}_low": made.low, f"{name}_high": made.high}
        for name, values in parts.items():
            np.save(Path(folder, name), values)
        return cls({name: np.load(Path(folder, f"{name}.npy"), mmap_mode="r" if len(parts[name]) else None) for name in parts})

    def contexts(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each context, or -1."""
        return search(self.sequences["contexts"], wanted, np.zeros(len(wanted), np.int64), np.full(len(wanted), self.count))

    def successors(self, places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Place of each successor of the contexts at ``places``, or -1."""
        pointers = self.sequences["pointers"]
        return search(self.sequences["successors"], (places.astype(np.uint64) << np.uint64(32)) | wanted,
                      pointers[places].astype(np.int64), pointers[places + 1].astype(np.int64))

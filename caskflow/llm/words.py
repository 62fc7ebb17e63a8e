"""Words of many texts at once, as 64-bit hashes.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. The functions work on the UTF-8 bytes of an Arrow
string column, so a batch of texts costs a few passes over its bytes and no Python string
is made. Equal words always have equal hashes, in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAKS = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

#: Bytes hashed at once, unless one word is longer.
SEGMENT = 1 << 18
#: Bytes of text in a slice of a batch, unless one text is longer.
SLICE = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[list(BREAKS)] = True

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """Word hashes of consecutive texts; text i has hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_MULTIPLIER, SEGMENT + 1), _powers(_INVERSE, SEGMENT + 1)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each span; the spans ascend and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + SEGMENT, side="right")))
        size = int(ends[last - 1] - origin)
        up, down = (_UP, _DOWN) if size <= SEGMENT else (_powers(_MULTIPLIER, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[origin : origin + size]] * up[:size], out=sums[1:])
        begin = starts[first:last] - origin
        out[first:last] = (sums[ends[first:last] - origin] - sums[begin]) * down[begin]
        first = last
    return mix(out)


def word_hashes(texts: pa.Array) -> Words:
    """The words of each text in order; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(bounds[0]), int(bounds[-1])
    if low == high:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]
    bounds = bounds - low
    inside = ~_IS_BREAK[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(starts)
    return Words(_hash_spans(data, begin, np.flatnonzero(ends) + 1), np.searchsorted(begin, bounds))


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, so that the arrays made
    for a run stay small whatever the batch size."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def shingle_hashes(words: Words, width: int) -> Words:
    """Hashes of every run of `width` words. A text with fewer words has one shingle, its
    whole word sequence; a text without words has none."""
    hashes, offsets = words
    counts = np.diff(offsets)
    total = len(hashes)
    rolled = np.full(total, width, dtype=np.uint64)
    for step in range(width):
        whole = max(0, total - step)
        rolled[:whole] *= np.uint64(_MULTIPLIER)
        rolled[:whole] += hashes[step:]
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[text])
        for word in hashes[offsets[text] : offsets[text + 1]].tolist():
            value = (value * _MULTIPLIER + word) % (1 << 64)
        rolled[offsets[text]] = value
    past = np.arange(total) - np.repeat(offsets[:-1], counts)
    keep = past < np.repeat(sizes, counts)
    out_offsets = np.concatenate(([0], np.cumsum(sizes)))
    return Words(mix(rolled[keep]), out_offsets)

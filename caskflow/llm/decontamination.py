"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is much shorter than a document, so whole documents are no match for its MinHash.
Items are therefore partitioned by size, and for each size every document is read in
overlapping windows twice that long. A passage that holds an item lies within one window,
and the two are alike enough to share at least one of ``Containment.hashes`` minima with
probability 1 - ``miss``. Each document that shares one is checked exactly: it must hold
the given percentage of the item's distinct word shingles.

The items are the queries. They go to the tasks in blocks of bounded size, and each block is
one pass over the documents without any shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.words import Words, shingle_hashes, slices, word_hashes

#: Most items that one pass over the documents looks for.
ITEM_BLOCK = 50_000


@dataclass(frozen=True)
class Containment:
    """A document contains an item if it has ``percent`` or more of the item's distinct
    ``width``-word shingles."""

    width: int = 5
    percent: int = 80
    miss: float = 1e-5

    @property
    def hashes(self) -> int:
        """A window has at most 4 times the shingles of an item of its size class."""
        shared = self.percent / 100
        return math.ceil(math.log(self.miss) / math.log(1 - shared / (5 - shared)))


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(4099)
    return (random.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 1 << 32, count, dtype=np.uint32))


class ItemIndex:
    """The shingle sets of items, and their minima by window length and hash function."""

    def __init__(self, texts: list[str | None], rule: Containment):
        self.rule, (self.factors, self.shifts) = rule, _permutations(rule.hashes)
        hashes, offsets = shingle_hashes(word_hashes(pa.array(texts, pa.string())), rule.width)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        self.minima: dict[int, list[dict[int, list[int]]]] = {}
        for item, shingles in enumerate(self.sets):
            if not len(shingles):
                continue
            length = 1 << int(offsets[item + 1] - offsets[item] - 1).bit_length()
            tables = self.minima.setdefault(length, [defaultdict(list) for _ in range(rule.hashes)])
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            for k, table in enumerate(tables):
                table[int((short * self.factors[k] + self.shifts[k]).min())].append(item)
        self.marks = {length: np.zeros((rule.hashes, 1 << 16), dtype=bool) for length in self.minima}
        for length, tables in self.minima.items():
            for k, table in enumerate(tables):
                self.marks[length][k, [value & 0xFFFF for value in table]] = True

    def candidates(self, shingles: Words) -> set[tuple[int, int]]:
        """(text, item) pairs where a window of the text shares a minimum with the item."""
        hashes, offsets = shingles
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        short, spare = (hashes >> np.uint64(32)).astype(np.uint32), np.empty(len(hashes), np.uint32)
        counts, cuts = np.diff(offsets), {}
        for length in self.minima:
            blocks = -(-counts // length)
            text = np.repeat(np.arange(len(counts)), blocks)
            first = np.cumsum(blocks) - blocks
            starts = offsets[text] + (np.arange(len(text)) - first[text]) * length
            cuts[length] = text, starts, text[1:] == text[:-1]
        for k in range(self.rule.hashes):
            np.multiply(short, self.factors[k], out=spare)
            np.add(spare, self.shifts[k], out=spare)
            for length, (text, starts, joined) in cuts.items():
                low = np.minimum.reduceat(spare, starts)
                low[:-1] = np.where(joined, np.minimum(low[:-1], low[1:]), low[:-1])
                table = self.minima[length][k]
                for window in np.flatnonzero(self.marks[length][k][low & 0xFFFF]):
                    found.update((int(text[window]), item) for item in table.get(int(low[window]), ()))
        return found


def contained_items(documents: DataFrame, items: DataFrame, rule: Containment = Containment()) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) for each document and item that
    it contains.

    Case of A-Z and the kind and number of blanks don't matter. Items without words are
    contained nowhere; an item shorter than a shingle only in a text with just its words.
    Rows that repeat an id are compared one by one. Only doc_id, item_id and text are read.
    """
    schema = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"

    def search(block):
        def run(batches):
            index = ItemIndex([item.text for item in block], rule)
            for batch in slices(batches):
                hashes, offsets = shingles = shingle_hashes(word_hashes(batch.column("text")), rule.width)
                ids, rows = batch.column("doc_id").to_pylist(), []
                for text, item in sorted(index.candidates(shingles)):
                    wanted = index.sets[item]
                    shared = int(np.isin(wanted, hashes[offsets[text] : offsets[text + 1]]).sum())
                    if 100 * shared >= rule.percent * len(wanted):
                        rows.append((ids[text], block[item].item_id, shared, len(wanted), shared / len(wanted)))
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "item_id", "n_shared", "n_shingles", "containment"])

        return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)

    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").toLocalIterator()
    found = [search(block) for block in batched(rows, ITEM_BLOCK)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def drop_contaminated(documents: DataFrame, items: DataFrame, rule: Containment = Containment()) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    return documents.join(contained_items(documents, items, rule).select("doc_id"), "doc_id", "left_anti").select(documents.columns)

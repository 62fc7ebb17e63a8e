"""Stretches of a text that repeat the same words over and over, and the text without the
repeats.

A run is a stretch of words with smallest period q (words q apart are identical) that is at
least two periods and ``FEWEST_WORDS`` words long and can't be extended to either side.
For every q, the words at the multiples of q are compared with those q further on. Each run of
period q holds such a pair, and reading on from the pair in both directions (see
``common_extension``) gives the whole run. That is about n log n pairs for n words, nearly all
of which differ at once. Many texts are searched together, with a word of its own after each.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.common_extension import CommonExtension
from caskflow.llm.words import slices

FEWEST_WORDS = 12
#: Equal pairs that are extended at once.
PAIRS = 1_000_000
#: A word: anything but blanks, tabs and line breaks.
WORD = regex.compile(r"[^\x20\x09-\x0D]+")


def _equal_pairs(codes: np.ndarray, longest: int):
    """(places, period) arrays of equal codes at a multiple of a period and one period on."""
    places, periods, waiting = [], [], 0
    for period in range(1, longest // 2 + 1):
        same = np.flatnonzero(codes[:-period:period] == codes[period::period])
        if len(same):
            places.append(same * period)
            periods.append(np.full(len(same), period))
            waiting += len(same)
        if waiting > PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, waiting = [], [], 0
    if waiting:
        yield np.concatenate(places), np.concatenate(periods)


def runs_in(codes: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of all runs in ``codes``, by start and then period. No run may
    be longer than ``longest``."""
    found, forward = [np.zeros((0, 3), np.int64)], None
    for places, periods in _equal_pairs(codes, longest):
        if forward is None:
            forward, backward = CommonExtension(codes), CommonExtension(codes[::-1])
        after = forward.lengths(places, places + periods)
        before = np.zeros_like(after)
        inner = np.flatnonzero(places > 0)
        end = len(codes) - places[inner]
        before[inner] = backward.lengths(end - periods[inner], end)
        length = before + after + periods
        whole = length >= np.maximum(FEWEST_WORDS, 2 * periods)
        found.append(np.unique(np.column_stack([places - before, length, periods])[whole], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # the same stretch also shows at multiples of its smallest period, which comes first
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batches):
    for batch in slices(batches):
        numbers = defaultdict(count().__next__)
        texts = [WORD.findall(text or "") for text in batch.column("text").to_pylist()]
        sizes = np.array([len(words) for words in texts])
        starts = np.cumsum(sizes + 1) - sizes - 1
        codes = np.empty(int(sizes.sum()) + len(texts), np.int32)
        for start, words in zip(starts, texts):
            codes[start : start + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        codes[starts + sizes] = len(numbers) + np.arange(len(texts))
        runs = runs_in(codes, int(sizes.max(initial=0)))
        owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
        runs[:, 0] -= starts[owner]
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        for text in np.unique(owner):
            change = np.zeros(sizes[text] + 1, np.int64)
            for start, length, period in runs[bounds[text] : bounds[text + 1]].tolist():
                change[start + period] += 1
                change[start + length] -= 1
            texts[text] = [texts[text][place] for place in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        fields = [pa.array(runs[:, place]) for place in range(3)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
             pa.array([" ".join(words) for words in texts], pa.large_string()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])


def find_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every document.

    ``runs`` is an array of (start, length, period) in words, numbered from 0, by start and then
    period. ``collapsed`` is the text with one blank between words and only the first period of
    each run left; a word stays out if it repeats in any run. Words are compared exactly, case
    included. Null and blank texts have no runs and an empty collapsed text. Rows that repeat a
    doc_id each have their own result. Only doc_id and text are read.
    """
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, the number of runs, the longest run (of equal ones the first, then that
    of the smallest period) with its exponent in thousandths, a digest of all runs, each
    written as start,length,period and a line feed, and a digest of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("before"), (-run.period).alias("rate"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (find_runs(documents).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.rate")).alias("period"),
                    F.expr("1000 * longest.length div -longest.rate").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))

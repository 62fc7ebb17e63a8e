"""Periodic runs against a search of every stretch."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from caskflow.llm import periodic_runs
from caskflow.llm.common_extension import CommonExtension
from caskflow.llm.periodic_runs import find_runs, run_report


def plain_runs(words):
    """Runs by going through all periods and all stretches that keep them."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
    return " ".join(word for place, word in enumerate(words) if place not in repeated)


def made_texts():
    rng = random.Random(4)
    texts = [None, "", " \t\r\n", "one", "a " * 11, "a " * 12, "A a " * 6, "ab cd " * 7, "é\x0bé " * 40, "  x " * 9]
    for _ in range(60):
        words = []
        while len(words) < rng.choice((5, 40, 300)):
            part = [rng.choice("abcdefgh") for _ in range(rng.choice((1, 2, 3, 7, 20)))]
            words += part * rng.choice((1, 1, 2, 3, 8)) + part[: rng.randrange(len(part))]
        texts.append(rng.choice((" ", "\n", " \t ")).join(words))
    return [*texts, "word " * 200_000, " ".join(str(n % 4000) for n in range(30_000)), texts[-1]]


@pytest.mark.parametrize("pairs", [1_000_000, 50])
def test_runs_match_a_plain_search(spark, monkeypatch, pairs):
    monkeypatch.setattr(periodic_runs, "PAIRS", pairs)
    texts = made_texts()
    frame = spark.createDataFrame([(text, n // 2, "x") for n, text in enumerate(texts)], "text string, doc_id int, runs string")
    found = sorted((row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in find_runs(frame).collect())
    expected = []
    for n, text in enumerate(texts):
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
        runs = [(0, len(words), 1)] if len(words) == 200_000 else [(0, 30_000, 4000)] if len(words) == 30_000 else plain_runs(words)
        expected.append((n // 2, runs, collapsed(words, runs)))
    assert found == sorted(expected)


def test_report_of_the_longest_run(spark):
    rows = [(1, "x y " * 7 + "end " + "a b c " * 4 + "a b"), (2, "a b"), (3, None)]
    report = {row.doc_id: tuple(row)[1:] for row in run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = "x y end a b c"
    assert report[1] == (2, 0, 14, 2, 7000, hashlib.sha256(b"0,14,2\n15,14,3\n").hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    empty = hashlib.sha256(b"").hexdigest()
    assert report[2] == (0, None, None, None, None, empty, hashlib.sha256(b"a b").hexdigest())
    assert report[3] == (0, None, None, None, None, empty, empty)


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("kinds", [1, 2, 30])
def test_common_extensions(kinds):
    rng = np.random.default_rng(kinds)
    for size in (1, 2, 30, 31, 32, 200, 999):
        codes = rng.integers(0, kinds, size)
        codes[size // 2 :] = codes[: size - size // 2]
        one, other = rng.integers(0, size, (2, 300))
        one, other = one[one != other], other[one != other]
        same = [next((k for k in range(size) if max(i, j) + k >= size or codes[i + k] != codes[j + k]), size) for i, j in zip(one, other)]
        if len(one):
            assert CommonExtension(codes).lengths(one, other).tolist() == same

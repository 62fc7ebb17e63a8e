"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from caskflow.llm import near_duplicates
from caskflow.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicate_groups


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def expected(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {(i, len(s), root[i], root[i] == i) for i, s in sets}


def made_texts():
    """Made-up texts: groups of edited copies around the bound, exact copies, odd rows."""
    rng = random.Random(11)
    words = [f"w{n}é" for n in range(500)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((30, 60, 200)))]
        for _ in range(rng.choice((1, 5, 20))):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += ["", None, " \t\n", "One", "one", "one two", "ONE\x0btwo", "one two three", "É é", "é é", "x" * 300_000, "x" * 300_000]
    rng.shuffle(rows)
    return [(3 * n + 1, text) for n, text in enumerate(rows)]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
@pytest.mark.parametrize("block", [1000, 7])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rows = made_texts()
    frame = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, digest string")
    found = near_duplicate_groups(frame, Similarity(width, percent)).collect()
    assert {tuple(r) for r in found} == expected(rows, width, percent)
    assert len(found) == len(rows)


def test_pruning_keeps_pairs_at_the_bound():
    for similarity in (Similarity(), Similarity(3, 85)):
        for compared in (24, 72, 144):
            fewest = similarity.fewest_matches(compared)
            assert 0 < fewest < compared * similarity.percent / 100


def test_dropping_keeps_one_of_each_group_and_all_columns(spark):
    text = " ".join(f"word{n}" for n in range(40))
    rows = [(2, text, "a"), (1, text + " more", "b"), (3, None, "c"), (None, text, "d"), (4, "other", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {1, 3, None, 4}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_boilerplate_makes_no_cell(spark):
    """Made-up texts that have 60 of 100 words in common meet in bands, but are not searched
    together; two edited copies among them are."""
    rng = random.Random(4)
    shared = " ".join(f"terms{n}" for n in range(60))
    rows = [(n, f"{shared} " + " ".join(f"own{rng.randrange(10**6)}" for _ in range(40))) for n in range(3000)]
    rows.append((3000, rows[17][1] + " more"))
    similarity = Similarity(3, 85)
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(8).mapInArrow(
        near_duplicates._sketches(similarity), "doc_id long, n_shingles long, digest binary, signature binary").checkpoint()
    assert {tuple(r) for r in near_duplicates._cells(texts, similarity).collect()} == {(17, 17), (3000, 17)}

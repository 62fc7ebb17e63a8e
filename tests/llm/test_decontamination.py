"""Benchmark items inside documents against plain set containment."""

from __future__ import annotations

import random
import re

from caskflow.llm.decontamination import contained_items, drop_contaminated


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_passages_in_long_texts(spark):
    rng = random.Random(8)
    vocabulary = [f"word{n}" for n in range(3000)]
    items = [(n, " ".join(rng.choice(vocabulary) for _ in range(rng.choice((6, 9, 20, 33, 60, 130))))) for n in range(60)]
    items += [(100, None), (101, " \n"), (102, "two words"), (5, items[5][1]), (None, "only a null id item has these nine words")]
    documents = [(900, "two  words"), (901, None), (902, "say two words more")]
    for n in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.choice((0, 40, 3000)))]
        if n % 2:
            passage = rng.choice(items[:60])[1].upper().split()
            for _ in range(rng.randrange(3)):
                passage[rng.randrange(len(passage))] = "changed"
            place = rng.randrange(len(words) + 1)
            words[place:place] = passage
        documents.append((n, "\n ".join(words)))
    frame = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, item_id string")
    found = contained_items(frame, spark.createDataFrame(items, "item_id long, text string"))
    sets = [(i, shingles(t)) for i, t in items]
    expected = sorted((d, i, len(s & own), len(s)) for d, t in documents for own in [shingles(t)] for i, s in sets
                      if s and 100 * len(s & own) >= 80 * len(s))
    assert len(expected) > 80
    assert sorted(tuple(r)[:4] for r in found.collect()) == expected
    left = drop_contaminated(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {d for d, _ in documents} - {e[0] for e in expected}


def test_no_items_or_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c d e f")], "doc_id long, item_id long, text string")
    assert contained_items(some, empty).count() == contained_items(empty, some).count() == 0

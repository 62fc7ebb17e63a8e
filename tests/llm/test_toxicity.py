"""The fuzzy lexicon against plain edit distances, and toxicity learned from made-up texts."""

from __future__ import annotations

import random

from caskflow.llm.fuzzy_lexicon import SHORTEST_FUZZY, Lexicon
from caskflow.llm.toxicity import drop_toxic, fit_toxicity, quoted, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_finds_all_terms_within_one_edit():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(3, 9))) for _ in range(60)})
    lexicon = Lexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(1, 10)))
        near = [(0, word)] if word in terms else [(1, t) for t in terms if len(t) >= SHORTEST_FUZZY and distance(word, t) == 1]
        assert lexicon[f'"{word.upper()}!'] == (min(near)[::-1] if near else None), word


def test_empty_lexicon():
    assert Lexicon([])["word"] is None


def test_quotation():
    assert quoted('they wrote "you grumpf" to me'.split(), 3)
    assert quoted("the word grumpf is rude".split(), 2)
    assert not quoted("you are a grumpf and more".split(), 3)


def texts():
    rng = random.Random(7)
    words = [f"plain{n}" for n in range(200)]
    rows = []
    for n in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(1, 80))]
        if n % 4 == 0:
            for _ in range(2):
                text.insert(rng.randrange(len(text) + 1), rng.choice(("grumpfle", "zonkhead", "GRUMPFLE!", "zonkhed")))
        rows.append((n, " ".join(text), int(n % 4 == 0)))
    return rows


def test_learned_scores(spark):
    rows = texts()
    odd = [(1000, None, 0), (1001, "", 0), (1002, "you grumpfel, grumpfle", 0), (None, "zonkhead", 0)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(frame, labels)
    assert {"grumpfle", "zonkhead"} <= set(model.terms) and not any(t.startswith("plain") for t in model.terms)
    found = {r.doc_id: r for r in score_toxicity(frame, model).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].predicted == y for i, _, y in rows)
    assert found[1000].score == found[1001].score < 0.5 < found[1002].score <= 1
    left = drop_toxic(frame, model)
    assert left.columns == frame.columns and left.where("doc_id % 4 = 0 AND doc_id < 600").isEmpty()
    assert left.count() == 450 + 3


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    some = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    model = fit_toxicity(some, empty)
    assert score_toxicity(some, model).first().predicted == 0 and score_toxicity(empty, model).count() == 0

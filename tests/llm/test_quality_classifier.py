"""The additive model on known functions, and quality learned from made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from caskflow.llm.additive_model import fit_additive_model
from caskflow.llm.quality_classifier import FEATURES, fit_quality, score_quality, text_features


def test_model_learns_single_features_and_a_pair():
    random_ = np.random.default_rng(2)
    features = random_.random((6000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5) | (features[:, 2] > 0.9)).astype(int)
    model = fit_additive_model(features[:4000], labels[:4000])
    assert (0, 1) in model.pairs
    assert ((model.score(features[4000:]) >= 0.5) == labels[4000:]).mean() > 0.95


def test_model_without_two_kinds_of_labels():
    assert fit_additive_model(np.ones((9, 2)), np.ones(9, int)).score(np.zeros((1, 2)))[0] > 0.8
    assert fit_additive_model(np.ones((0, 2)), np.ones(0, int)).score(np.zeros((1, 2)))[0] == 0.5


def test_features():
    rows = text_features(pa.array([None, "", "A a. a|\nb"]))
    assert not rows[:2].any()
    found = dict(zip(FEATURES, rows[2]))
    assert found["upper"] == found["stop"] == found["pipe"] == found["line"] == 1 / 9
    assert found["distinct_words"] == 1 and found["distinct_runs"] == 1


def test_learned_scores(spark):
    rng = random.Random(5)
    rows = []
    for n in range(500):
        words = [rng.choice(("alpha", "beta", "of", "and")) + rng.choice(("", "ly", "s.")) for _ in range(rng.randrange(20, 90))]
        rows.append((n, " ".join(words) if n % 3 else "!! ".join(words).upper(), int(n % 3 > 0)))
    frame = spark.createDataFrame(rows + [(900, None, 1), (901, "", 1)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(frame, fit_quality(frame, labels)).collect()}
    assert len(found) == 502 and all(found[i].predicted == y for i, _, y in rows)
    assert 0 <= found[900].score == found[901].score <= 1

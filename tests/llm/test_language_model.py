"""Language-model scores against the same sums written out plainly, on made-up texts."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caskflow.llm import language_model
from caskflow.llm.language_model import score_documents

D = language_model.DISCOUNT


def plain_scores(rows, frequent):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t, _ in rows}
    learn = [i for i, _, train in rows if train]
    single = Counter(w for i in learn for w in tokens[i])
    often = {w for w, _ in Counter(w for words in tokens.values() for w in words if w).most_common(frequent)}

    def steps(words):
        """Each context, two words long after a frequent word, with the next token."""
        return [((a, before) if a in often else a, b) for before, a, b in zip([None, *words], words, words[1:])]

    pairs = Counter(p for i in learn for p in steps(tokens[i]))
    contexts = Counter(a for i in learn for a, _ in steps(tokens[i]))
    kinds = Counter(a for a, _ in pairs)
    total, distinct, out = sum(single.values()), len(single), {}
    for i, words in tokens.items():
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        alone = {w: (max(single[w] - D, 0) + D * distinct / (distinct + 1)) / total for w in words}
        score = math.log10(alone[words[0]])
        for a, b in steps(words):
            seen = contexts[a]
            score += math.log10((max(pairs[a, b] - D, 0) + D * kinds[a] * alone[b]) / seen if seen else alone[b])
        out[i] = (len(words), sum(w in single for w in words), total, base, score)
    return out


@pytest.mark.parametrize("shard, frequent, large", [(300, 2, 500_000), (300, 2, 20), (10_000_000, 100_000, 500_000)])
def test_scores(spark, monkeypatch, shard, frequent, large):
    monkeypatch.setattr(language_model, "LARGE", large)
    monkeypatch.setattr(language_model, "SHARD_TEXT", shard)
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.7))}é" for _ in range(4000)]
    passage = " ".join(words[:40])
    rows = [(n, " ".join(rng.choice(words) for _ in range(rng.randrange(60))), n % 4 > 0) for n in range(80)]
    rows += [(100 + n, "One " + passage.upper().replace("É", "é"), n > 0) for n in range(4)] + [(200, None, True), (201, "\n", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("words", F.lit("x"))
    found = {r.doc_id: tuple(r)[1:] for r in score_documents(frame, F.col("learn")).collect()}
    expected = plain_scores(rows, frequent)
    assert found.keys() == expected.keys()
    for i, row in expected.items():
        assert found[i][:3] == row[:3]
        assert found[i][3] == pytest.approx(row[3]) and found[i][4] == pytest.approx(row[4], abs=0.02)


def test_unseen_pairs_fall_back_on_the_next_word(spark):
    rows = [(n, "red car blue car old car new boat") for n in range(20)] + [(100, "new car"), (101, "new blue")]
    found = {r.doc_id: r.score for r in score_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert found[100] > found[101] + 0.3


def test_two_words_of_context_after_a_thousand_common_words(spark):
    common = " ".join(f"c{n}" for n in range(300))
    rows = [(n, f"{common} {common}") for n in range(9)] + [(10 + n, "left middle up") for n in range(4)] + [(20 + n, "right middle down") for n in range(4)]
    rows += [(100, "left middle up"), (101, "left middle down")]
    found = {r.doc_id: r.score for r in score_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert found[100] > found[101] + 0.3


def test_unknown_words_score_below_known_ones(spark):
    rows = [(n, f"the cat saw bird{n} and bird{n + 50}") for n in range(50)] + [(100, "the the the"), (101, "xqz vvk jjw"), (102, "bird1 bird7 bird9")]
    found = {r.doc_id: r.score for r in score_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert found[101] < found[102] < found[100]


def test_a_repeated_word_is_spread_over_parts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LARGE", 100)
    texts = language_model.Texts(np.zeros(1, np.int64), np.ones(1, bool), np.array([2000]), np.arange(1, 1001, dtype=np.uint64) << np.uint64(40),
                                 np.stack([np.zeros(1000, np.int64), np.arange(1000)], 1).ravel())
    model = language_model.Model(np.empty(0, np.uint64), np.empty(0, np.int64), 1001, 2001, 1)
    steps = language_model._steps(texts, model, language_model.Large.of({1 << 40: 1001}))
    assert np.bincount(steps.context).max() < 200


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert score_documents(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    found = score_documents(spark.createDataFrame([(1, "a b"), (None, "a")], schema), F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in found if r.doc_id) == [(1, 3, 0, 0)]
    assert len(found) == 2


def test_held_out_texts_change_no_other_score(spark, monkeypatch):
    """One frequent word is allowed; the held-out text makes another word the commonest."""
    monkeypatch.setattr(language_model, "FREQUENT", 1)
    texts = ["a b a c a b", "a b c b a", "c a b a a", "b c a b c"]
    scores = []
    for held_out in ("z", "c b c c c c c c c c b c c c c c"):
        frame = spark.createDataFrame(list(enumerate([*texts, held_out])), "doc_id long, text string")
        scored = language_model.score_documents(frame, F.col("doc_id") < len(texts))
        scores.append({row.doc_id: tuple(row) for row in scored.collect() if row.doc_id < len(texts)})
    assert scores[0] == scores[1]


def test_ascending_contexts_are_sent_in_fewer_bytes():
    contexts = np.sort(np.random.default_rng(5).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    sent = language_model._planes(language_model._gaps(contexts))
    assert len(pa.compress(sent, "lz4", asbytes=True)) < 0.85 * contexts.nbytes
    column = pa.chunked_array([[sent, b"", sent]])
    assert language_model._joined_gaps(column).tolist() == [*contexts.tolist(), *contexts.tolist()]


def test_packed_texts_take_few_bytes(monkeypatch):
    # Words made up for the test, a few of them common.
    drawn = np.random.default_rng(3).zipf(1.3, 200_000) % 20_000
    text = pa.array([" ".join(f"w{n}" for n in drawn)])
    batch = pa.RecordBatch.from_arrays([pa.array([7]), text, pa.array([True])], ["doc_id", "text", "train"])
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    row = next(language_model._pack([batch])).to_pylist()[0]
    texts = language_model.Texts.of(row)
    assert texts.sizes.tolist() == [len(drawn)] and len(texts.words) == len(set(drawn.tolist()))
    assert len(set(zip(texts.places.tolist(), drawn.tolist()))) == len(texts.words)
    plain = texts.words.tobytes() + texts.places.astype(np.uint16).tobytes()
    sent = pa.compress(row["words"] + row["places"], "lz4", asbytes=True)
    assert len(sent) < 0.85 * len(pa.compress(plain, "lz4", asbytes=True))


def test_looking_a_shard_up_takes_little_memory(monkeypatch):
    """Three batches ask for a million steps in all, many of them the same and some unseen in
    training; the answers are those of one look-up of everything."""
    rng, rows = np.random.default_rng(8), []
    known = np.unique(rng.integers(1, 1 << 63, 200_000, dtype=np.uint64))
    for batch in range(3):
        contexts = np.sort(rng.choice(known, 110_000, replace=False))
        kinds = rng.integers(1, 6, len(contexts)).astype(np.uint32)
        following = np.arange(kinds.sum(), dtype=np.uint32) % 1000
        rows.append({"shard": 0, "batch": batch, "contexts": language_model._planes(language_model._gaps(contexts)), "kinds": language_model._planes(kinds),
                     "following": language_model._planes(following), "counts": language_model._planes(rng.integers(0, 3, len(following)).astype(np.uint32))})
    asked = pa.Table.from_pylist(rows, language_model._arrow(language_model._ASKED))
    large = language_model.Large.of({})
    tracemalloc.start()
    answers = language_model._answer(asked, large)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80_000_000
    monkeypatch.setattr(language_model, "LOOKED_UP", 10_000_000)
    assert answers.equals(language_model._answer(asked, large))

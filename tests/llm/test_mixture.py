"""The source mixture: targets, exact quotas, even schedule and repeatable results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caskflow.llm import mixture
from caskflow.llm.mixture import mix_sources, mixed_documents, mixture_report, source_targets


def documents(spark):
    rng = random.Random(4)
    rows = []
    for source, count in (("a", 300), ("B", 5), ("é", 40), (None, 60), ("tiny", 1), ("blank", 2)):
        for _ in range(count):
            size = 0 if source == "blank" else rng.choice((0, 1, 30, 300))
            rows.append((len(rows), "\t \n".join(["w"] * size) or None, source, 7))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, number int")


def plain_targets(sizes):
    """Reshare the excess by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: n % 3 + 1 for n, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in free))
        above = {s: 3.0 * sizes[s] for s in free if level * weight[s] >= 3 * sizes[s]}
        if not above:
            return full | {s: level * weight[s] for s in free}
        full |= above


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 50)
    frame = documents(spark)
    rows = mixture_report(frame).collect()
    source_of = {r.doc_id: r.source for r in frame.collect()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
    expected = plain_targets(sizes)
    assert len(rows) == frame.count()
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert taken[source] == round(r.target)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture_report(frame.repartition(7)).collect()))


def test_slots_are_filled_evenly_and_from_one_source(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 50)
    frame = documents(spark)
    source_of = {r.doc_id: r.source for r in frame.collect()}
    slots = defaultdict(list)
    for r in mix_sources(frame)[1].collect():
        slots[r.slot].append(r)
    total, filled = max(slots), {}
    for slot, pieces in slots.items():
        if slot < total:
            assert len({source_of[p.doc_id] for p in pieces}) == 1
            assert sum(p.end_word - p.first_word for p in pieces) <= 50
            filled[slot] = source_of[pieces[0].doc_id]
    half = Counter(s for n, s in filled.items() if n < total / 2)
    for source, count in Counter(filled.values()).items():
        assert abs(half[source] - count / 2) <= 6


def test_rows_of_the_mix_hold_the_words_taken(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 50)
    frame = documents(spark)
    mixed = mixed_documents(frame.withColumn("slot", F.lit("x")))
    assert mixed.columns == [*frame.columns, "slot", "place"]
    taken, texts = Counter(), {r.doc_id: r.text for r in frame.collect()}
    rows = mixed.collect()
    for r in rows:
        taken[r.doc_id] += len(r.text.split())
        assert r.text in texts[r.doc_id]
    assert taken == Counter({r.doc_id: r.taken for r in mixture_report(frame).collect() if r.taken})
    assert len({(r.slot, r.place) for r in rows}) == len(rows)


def test_empty_table_and_blank_texts(spark):
    schema = "doc_id long, text string, source string"
    assert mixture_report(spark.createDataFrame([], schema)).count() == 0
    row = mixture_report(spark.createDataFrame([(1, None, None)], schema)).first()
    assert tuple(row) == (1, 0, 0, 0.0, 0)
    assert source_targets(spark.createDataFrame([("a", 5)], "source string, size long")).first().target == 5

"""The pipeline on a small corpus made up for the test, and on empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_documents():
    """Clean texts, toxic ones with an invented insult, a near copy, an exact copy, a benchmark
    text, an address, and odd rows."""
    rng = random.Random(3)
    words = [f"word{n}" for n in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(120)]
    texts += [" zorgblatt ".join(" ".join(rng.choice(words) for _ in range(15)) for _ in range(3)) for _ in range(40)]
    item = " ".join(rng.choice(words) for _ in range(25))
    special = [texts[0] + " more", texts[1], f"Before it {item} after it", texts[2][:200] + " write to some.one@mail.example now", None, "", " \n"]
    rows = [(n, text, "en", f"source{n % 3}", len(text or "")) for n, text in enumerate(texts + special)]
    return rows, [(n, None, int(120 <= n < 160)) for n in range(150)], item


def write(spark, folder, documents, labels, items):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rows, labels, item = made_documents()
    write(spark, tmp_path, rows, labels, [(1, item)])
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        if name != "mixture":
            assert docs.columns == [column.split()[0] for column in DOCUMENTS.split(", ")]
        left[name] = {row.doc_id: row.text for row in docs.collect()}
    toxic, copies = set(range(120, 160)), {160, 161}
    assert set(left["toxicity"]) == {row[0] for row in rows} - toxic
    assert set(left["near duplicates"]) == set(left["toxicity"]) - copies
    assert set(left["benchmark"]) == set(left["near duplicates"]) - {162}
    assert left["personal data"][163].endswith("write to [EMAIL] now")
    assert set(left["mixture"]) <= set(left["personal data"]) - {164, 165, 166}


def test_word_shares_of_the_output_match_the_weights(spark, tmp_path):
    rows, labels, item = made_documents()
    write(spark, tmp_path, rows, labels, [(1, item)])
    words = dict.fromkeys(("source0", "source1", "source2"), 0)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        words[row.source] += len(row.text.split())
    total = sum(words.values())
    assert [words[f"source{n}"] / total for n in range(3)] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

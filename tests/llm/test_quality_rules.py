"""Rule figures against plain counting, and the verdict on texts of other words."""

from __future__ import annotations

import random
import re

from caskflow.llm.quality_rules import judge_quality

WORD = r"[^\x20\x09-\x0D]+"


def figures(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_figures_and_verdict(spark):
    rng = random.Random(12)
    good, junk = [f"goodé{n}" for n in range(40)], [f"Junk|{n}" for n in range(40)]
    texts = [None, "", " \n\t", "a", "a b c a b c", "a b c d a b c", "a a a a a", "x\ny\nx\n \n \n x\nx\r", "# * <b> &amp; 100%", "\x0b\x0c1\x1c2"]
    for n in range(120):
        words = [rng.choice(good if n % 3 else junk) for _ in range(rng.randrange(30, 200))]
        if n % 5 == 0:
            words += words[: rng.randrange(len(words))]
        texts.append("".join(word + rng.choice((" ", "\n", "  \t")) for word in words))
    texts.append("again and again " * 20_000)
    frame = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, words string")
    trusted = frame.where("text like 'goodé%'")
    found = {r.doc_id: r for r in judge_quality(frame, trusted).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts[:-1]):
        assert tuple(found[n])[1:7] == figures(text), text
        if n >= 10:
            assert found[n].kept == (not found[n].base_failed and text.startswith("good"))
    assert found[len(texts) - 1].n_repeat_words == 60_000
    assert all(not r.kept or not r.base_failed for r in judge_quality(frame, trusted.limit(0)).collect())


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(empty, empty).count() == 0

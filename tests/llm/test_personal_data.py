"""Personal data by form against the plain expressions, and by context. All data is made up."""

from __future__ import annotations

import random
import re

from caskflow.llm.personal_data import KINDS, find_personal_data, mask_personal_data, passes_check_digit, span_report, spans_by_form

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = [True, all(int(p) <= 255 for p in match[0].split(".")) if kind == 1 else True,
                    12 <= len(digits) <= 19 and passes_check_digit(digits), 9 <= len(digits) <= 15]
            if good[kind]:
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def test_spans_match_the_plain_expressions():
    rng = random.Random(2)
    pieces = ["@", ".", "a", "b.c", "x@y.z", "1", "22", "300", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "+1 (555) 010-9999",
              " ", "-", "10.0.0.1", "é", "\n", "%", "_", "(", "0", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert spans_by_form(text) == plain_spans(text), text


def test_very_long_texts_take_no_quadratic_time():
    assert spans_by_form("a" * 2_000_000 + "1" * 2_000_000) == []
    assert spans_by_form("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]


def test_each_kind_is_counted_by_itself(spark):
    text = "a@b.c d@e.f g@h.i 10.0.0.1 10.0.0.2, 4111 1111 1111 1111, +1 (555) 010-9999 / +1 555 010 9998 / +1 555 010 9997 / +1 555 010 9996"
    row = span_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (3, 2, 1, 4)


def cards(rng, good):
    while True:
        digits = "".join(rng.choice("0123456789") for _ in range(16))
        if passes_check_digit(digits) == good:
            return digits


def test_contexts_reveal_misspelled_cases(spark):
    rng = random.Random(6)
    texts = [f"Pay with card {cards(rng, True)} today" for _ in range(30)]
    texts += [f"Pay with card {cards(rng, False)} today", f"Part {cards(rng, False)} is in stock", None, "", "é mail a.b@c.example now"]
    frame = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(frame).collect()}
    assert len(found) == len(texts)
    assert all(len(found[n].by_form) == len(found[n].spans) == 1 for n in range(30))
    assert (found[30].by_form, [tuple(s) for s in found[30].spans]) == ([], [(14, KINDS.index("card"), 30)])
    assert not found[31].spans and not found[32].spans and not found[33].spans
    report = {r.doc_id: r for r in span_report(frame).collect()}
    assert report[34].spans == "email:7:20" and report[34].n_email == 1 and report[30].spans == "card:14:30"
    masked = mask_personal_data(frame)
    assert masked.columns == frame.columns
    texts_left = {r.doc_id: r.text for r in masked.collect()}
    assert texts_left[30] == texts_left[0] == "Pay with card [CARD] today" and texts_left[31] == texts[31]
    assert texts_left[34] == "é mail [EMAIL] now" and texts_left[32] is None and len(texts_left) == len(texts)


def test_contexts_reveal_numbers_in_groups(spark):
    rng = random.Random(8)
    texts = [f"Pay with card {cards(rng, True)} today" for _ in range(30)] + [f"Please call +1 555 010 {n} now" for n in range(1000, 1030)]
    texts += ["Pay with card 4111 1111 1111 1112 today", "Please call 555 123 4567 now", "Please call (555) 123-4567 now",
              "Pay with card 4111111111111112 12 times", "Rows 555 123 4567 of it", "Pay with card 4111 1111 1111 1112 12 27",
              "Please call (555) 123-4567 24 hours", "Please call 1 2 3 (555) 123-4567 now"]
    masked = mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.text for r in masked.collect()}
    assert [found[n] for n in range(60, 68)] == [
        "Pay with card [CARD] today", "Please call [PHONE] now", "Please call [PHONE] now", "Pay with card [CARD] 12 times", texts[64],
        "Pay with card [CARD] 12 27", "Please call [PHONE] 24 hours", "Please call 1 2 [PHONE] now"]


def test_no_documents(spark):
    assert span_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Chat formatting: exact round trips, loss flags and turn order."""

from __future__ import annotations

import hashlib

from caskflow.llm.chat_format import (
    conversation_digests, format_conversations, formatted_text, loss_text, read_turns)
from pyspark.sql import functions as F

SCHEMA = "turn long, role string, conv_id long, text string, segments string"

#: Made-up chat turns, some with control strings, escapes and odd roles.
CONVERSATIONS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello ### user: x </turn>\n")],
    2: [("user", "\\### assistant: </turn> ok"), ("assistant", "\\b\\o\\c\\\\d \\"), ("user", "")],
    3: [("assistant", "I begin"), ("user", "Ünïcode \U0001f600"), ("assistant", "\U0001f600")],
    4: [("user", "a"), ("user", "b")],
    5: [("odd: role</turn>###\\", "text: more"), ("", "x" * 100_000)],
}


def frame(spark):
    rows = [(n, role, conv, text, "x") for conv, turns in CONVERSATIONS.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1] + [(0, None, 6, None, None), (0, None, 6, None, None)], SCHEMA)


def test_turns_and_learned_text_are_read_back(spark):
    out = format_conversations(frame(spark)).select(
        "*", read_turns(formatted_text(F.col("segments"))).alias("read"), loss_text(F.col("segments")).alias("learned"))
    found = {r.conv_id: r for r in out.collect()}
    assert found.keys() == {*CONVERSATIONS, 6}
    assert [tuple(t) for t in found[6].read] == [("", ""), ("", "")]
    for conv, turns in CONVERSATIONS.items():
        assert [tuple(t) for t in found[conv].read] == turns
        assert found[conv].learned == "".join(text for role, text in turns if role == "assistant")
        assert [s.loss for s in found[conv].segments[1::3]] == [role == "assistant" for role, _ in turns]
        assert not any(s.loss for s in found[conv].segments[0::3] + found[conv].segments[2::3])


def test_turn_order(spark):
    found = {r.conv_id: (r.valid, r.first_bad_turn) for r in format_conversations(frame(spark)).collect()}
    assert found == {1: (True, None), 2: (True, None), 3: (False, 0), 4: (False, 1), 5: (False, 0), 6: (False, 0)}


def test_digests(spark):
    row = conversation_digests(frame(spark)).where("conv_id = 3").first()
    said = "".join(f"{role}\n{text}\n" for role, text in CONVERSATIONS[3])
    assert row.n_turns == 3 and row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert row.loss_chars == 8 and row.loss_sha256 == hashlib.sha256("I begin\U0001f600".encode()).hexdigest()


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0

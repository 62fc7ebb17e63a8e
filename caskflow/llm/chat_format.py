"""Conversations as training text, with a loss flag for every segment.

A ``ChatTemplate`` declares the control strings, which role may follow which, and whose
texts the model learns to write. A conversation becomes a list of segments: a turn's opening
mark, its text and its closing mark. Only the texts of learned roles carry ``loss = true``.

Control strings inside texts are written as backslash escapes, so text can never be taken
for a mark, and ``read_turns`` and ``loss_text`` get back exactly what went in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening + role + divider + text + closing``.

    ``follows`` is the state machine: for each state, the start or the last accepted role,
    the roles that may come next. ``learned`` lists the roles whose texts count in the loss.
    """

    opening: str = "### "
    divider: str = ": "
    closing: str = " </turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    @property
    def escapes(self) -> tuple[tuple[str, str], ...]:
        """What is written instead of each control string. The backslash itself comes first
        and its escape has none, so undoing them in reverse order is exact."""
        return (("\\", "\\b"), (self.opening.strip(), "\\o"), (self.closing.strip(), "\\c"))

    def escape(self, text: Column) -> Column:
        for plain, written in self.escapes:
            text = F.replace(text, F.lit(plain), F.lit(written))
        return text

    def unescape(self, text: Column) -> Column:
        for plain, written in reversed(self.escapes):
            text = F.replace(text, F.lit(written), F.lit(plain))
        return text

    def escape_role(self, role: Column) -> Column:
        return F.replace(self.escape(role), F.lit(self.divider), F.lit("\\d"))

    def unescape_role(self, role: Column) -> Column:
        return self.unescape(F.replace(role, F.lit("\\d"), F.lit(self.divider)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, segments, valid and first_bad_turn.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns are taken
    by turn number, equal numbers by role and text, missing numbers first. A null role or
    text is empty; repeated rows are turns like others. ``segments`` is an array of (text,
    loss). ``first_bad_turn`` is the position, from 0, of the first turn whose role the
    state machine does not accept, or null. Conversations out of order are still formatted,
    and marked with ``valid = false``, so the caller decides.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segments(turn: Column) -> Column:
        mark = F.concat(F.lit(template.opening), template.escape_role(turn.role), F.lit(template.divider))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(turn.text).alias("text"), turn.role.isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    steps = F.array(*[F.array(F.lit(last), F.lit(role)) for last, roles in template.follows.items() for role in roles])

    def accepted(turn: Column, position: Column) -> Column:
        last = F.when(position == 0, F.lit(START)).otherwise(F.get("turns", position - 1).role)
        return F.array_contains(steps, F.array(last, turn.role))

    bad = F.array_position(F.transform("turns", accepted), F.lit(False))
    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        (bad == 0).alias("valid"), F.when(bad > 0, bad - 1).alias("first_bad_turn"))


def formatted_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment.text), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a training text, parsed from its marks."""
    pieces = F.split(formatted, F.lit("\\Q" + template.closing + "\\E"))
    opening, divider = len(template.opening), len(template.divider)

    def turn(piece: Column) -> Column:
        cut = F.instr(piece, template.divider)
        return F.struct(
            template.unescape_role(F.substring(piece, F.lit(opening + 1), cut - 1 - opening)).alias("role"),
            template.unescape(F.substring(piece, cut + divider, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss flags, unescaped, in order and with nothing between."""
    learned = F.filter(segments, lambda segment: segment.loss)
    return F.array_join(F.transform(learned, lambda segment: template.unescape(segment.text)), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatting keeps of each conversation, read back from its output: turn count and
    digest, length and digest of the learned text, and the length of the formatted text."""
    formatted = format_conversations(turns, template).select(
        "*", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments"), template).alias("learned"))
    read = formatted.withColumn("read", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid", "first_bad_turn")

"""Find personal data: by form, and by the contexts that known cases teach.

*Form*: e-mail addresses, IP addresses, payment cards with a valid check digit and phone
numbers are found by pattern in every text.

*Context*: other words that look like such data, but break a rule of form, are candidates, and
so are numbers written in groups, such as "(555) 123-4567".
The cases found by form are seeds. A lexical pattern is a neighbouring word on one side of a
seed or candidate, such as "card" before it. Patterns and values make a graph: a pattern is
as good as the values that it stands next to, a candidate value as good as its patterns. The
scores are passed back and forth ``ROUNDS`` times. Candidates next to a good pattern are
personal data too.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.llm.words import slices
from caskflow.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

ROUNDS = 4
#: A pattern is good if it scores GOOD or more and stands next to FEWEST_SEEDS different
#: seeds or more.
GOOD, FEWEST_SEEDS = 0.8, 5
#: Values that a pattern is taken to have met without any being personal data.
DOUBT = 1.0

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Groups of digits that may make up one number, the first one perhaps in brackets.
_GROUPS = re.compile(r"(?<![\w.@+-])(?:\([0-9]++\)|\+?[0-9]++)(?:[\x20().-]{1,3}[0-9]++)+(?![\w@])")
_GROUP = re.compile(r"[^\x20]+")
_DIGITS = re.compile(r"[0-9]+")
#: Digits per group in the usual ways to write card and phone numbers, longest first.
SHAPES = [(4, 4, 4, 4, 3), (4, 4, 4, 4), (1, 3, 3, 4), (2, 3, 3, 4), (3, 3, 3, 4), (4, 6, 5), (4, 6, 4), (3, 3, 4)]
#: Digits of a number in groups, and those from which on a single word is a number of its own.
FEWEST_DIGITS, MOST_DIGITS, OWN_DIGITS = 7, 19, 9
_HINT = re.compile(r"[0-9@]")
_EDGE = ".,;:!?'\"()[]{}<>|#*$%&"
_BLANK = re.compile(r"\s")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def passes_check_digit(digits: str) -> bool:
    """Luhn: with every second digit from the right doubled, all digits add up to tens."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def spans_by_form(text: str) -> list[Span]:
    """The cases that their form alone shows, per kind from left to right without overlap."""
    spans, end = [], 0
    for match in _DOMAIN.finditer(text):
        # the part before the @ is measured from there, so long words without one cost nothing
        start = match.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            spans.append((start, 0, match.end()))
            end = match.end()
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in match[0].split("."))):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_check_digit(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _resembles(word: str) -> int | None:
    """The kind that a word looks like, whatever rule of form it breaks."""
    digits = _digits(word)
    if "@" in word[1:-1]:
        return 0
    if word.count(".") == 3 and digits == len(word) - 3:
        return 1
    if digits >= max(7, 0.7 * len(word)):
        return 2 if digits >= 12 else 3
    return None


def _digits(text: str) -> int:
    return sum("0" <= letter <= "9" for letter in text)


def _split_numbers(text: str, start: int, end: int) -> list[Span]:
    """The numbers in a stretch of digit groups. Groups in a usual shape are a number of their
    own; those between them are one too, or several if they have too many digits for one."""
    groups = [match.span() for match in _DIGITS.finditer(text, start, end)]
    lengths = tuple(last - first for first, last in groups)
    numbers, open_, place = [], [], 0
    while place < len(groups):
        size = next((len(shape) for shape in SHAPES if lengths[place : place + len(shape)] == shape), 0)
        if size or sum(last - first for first, last in open_) + lengths[place] > MOST_DIGITS:
            numbers.append(open_)
            open_ = []
        if size:
            numbers.append(groups[place : place + size])
        else:
            open_.append(groups[place])
        place += size or 1
    spans = []
    for number in filter(None, [*numbers, open_]):
        digits, first = sum(last - first for first, last in number), number[0][0]
        if FEWEST_DIGITS <= digits <= MOST_DIGITS:
            spans.append((first - (first > start and text[first - 1] in "(+"), 2 if digits >= 12 else 3, number[-1][1]))
    return spans


def _grouped_numbers(text: str, taken: list[tuple[int, int]]) -> list[Span]:
    """Numbers written in groups with blanks between them. They end at words that are numbers
    of their own and at the spans ``taken``, which ascend."""
    spans, next_taken = [], 0
    for match in _GROUPS.finditer(text):
        run: list[tuple[int, int]] = []
        for group in [*_GROUP.finditer(text, match.start(), match.end()), None]:
            if group:
                while next_taken < len(taken) and taken[next_taken][1] <= group.start():
                    next_taken += 1
                free = next_taken == len(taken) or taken[next_taken][0] >= group.end()
                if free and _digits(group[0]) < OWN_DIGITS and _resembles(group[0]) != 1:
                    run.append(group.span())
                    continue
            if len(run) > 1:
                spans += _split_numbers(text, run[0][0], run[-1][1])
            run = []
    return spans


def _neighbours(text: str, start: int, end: int) -> list[str]:
    """The words before and after a span, marked with their side."""
    before, after = text[max(0, start - 60) : start].split(), text[end : end + 60].split()
    return [side + word.strip(_EDGE).lower() for side, word in (("<", before[-1] if before else ""), (">", after[0] if after else ""))
            if word.strip(_EDGE)]


def text_cases(text: str) -> list[tuple]:
    """(start, end, kind, value, seed, patterns) of all seeds and candidates of a text."""
    if not _HINT.search(text):
        return []
    seeds = spans_by_form(text)
    cases = [(start, end, kind, text[start:end], True, _neighbours(text, start, end)) for start, kind, end in seeds]
    taken = sorted((start, end) for start, _, end in seeds)
    grouped = _grouped_numbers(text, taken)
    cases += [(start, end, kind, text[start:end], False, _neighbours(text, start, end)) for start, kind, end in grouped]
    place, taken = 0, sorted([*taken, *((start, end) for start, _, end in grouped)])
    while match := _HINT.search(text, place):
        start = match.start()
        while start > place and not text[start - 1].isspace():
            start -= 1
        stop = _BLANK.search(text, match.end())
        place = stop.start() if stop else len(text)
        word = text[start:place]
        start += len(word) - len(word.lstrip(_EDGE))
        word = word.strip(_EDGE)
        end, kind = start + len(word), _resembles(word) if len(word) <= 100 else None
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if kind is not None and not (taken and taken[0][0] < end):
            cases.append((start, end, kind, word, False, _neighbours(text, start, end)))
    return cases


_CASE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string()),
                   ("seed", pa.bool_()), ("patterns", pa.list_(pa.string()))])


def _read_cases(batches):
    for batch in slices(batches):
        cases = [[dict(zip(("start", "end", "kind", "value", "seed", "patterns"), case)) for case in text_cases(text or "")]
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(cases, pa.list_(_CASE))],
                                         ["doc_id", "text_hash", "cases"])


def good_patterns(cases: DataFrame) -> DataFrame:
    """(kind, pattern, score) of the patterns that mark personal data, from cases (kind,
    value, seed, patterns)."""
    edges = (cases.select("kind", "value", "seed", F.explode("patterns").alias("pattern"))
             .groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed"))
             .withColumn("score", F.col("seed").cast("double"))).checkpoint()
    for _ in range(ROUNDS):
        patterns = edges.groupBy("kind", "pattern").agg(
            (F.sum("score") / (F.count("value") + DOUBT)).alias("score"), F.count_if("seed").alias("seeds"))
        values = (edges.where(~F.col("seed")).select("kind", "pattern", "value").join(patterns, ["kind", "pattern"])
                  .groupBy("kind", "value").agg(F.avg("score").alias("_score")))
        edges = (edges.join(values, ["kind", "value"], "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.col("_score"))).drop("_score")).checkpoint()
    return patterns.where((F.col("score") >= GOOD) & (F.col("seeds") >= FEWEST_SEEDS)).select("kind", "pattern", "score")


def _found(documents: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, and the spans by form and in all."""
    checkpoint_dir(documents.sparkSession)
    read = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(_read_cases, "doc_id long, text_hash long, cases array<struct<start int, end int, kind int, "
                                     "value string, seed boolean, patterns array<string>>>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    cases = read.select("row", F.inline("cases"))
    added = (cases.where(~F.col("seed")).withColumn("pattern", F.explode("patterns"))
             .join(good_patterns(cases), ["kind", "pattern"])
             .groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added")))
    seeds = F.transform(F.filter("cases", lambda case: case.seed), lambda case: F.struct(case.start, case.kind, case.end))
    return (read.withColumn("by_form", F.array_sort(seeds)).join(added, "row", "left")
            .select("doc_id", "text_hash", "by_form", F.when(F.col("added").isNull(), F.col("by_form")).otherwise(
                F.array_sort(F.concat("by_form", "added"))).alias("spans")))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, by_form, spans) for every document.

    Both are arrays of (start, kind, end) ordered by start, then kind as in ``KINDS``; kind is
    the place in it. Positions count code points, and the end is exclusive. ``by_form`` has
    the cases found by form; ``spans`` adds those found by context. Null texts are empty.
    Rows that repeat a doc_id keep their own cases. Only doc_id and text are read.
    """
    return _found(documents).drop("text_hash")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def span_report(documents: DataFrame) -> DataFrame:
    """Per document, the number of cases of each kind found by form, a digest of them, and
    all spans as text."""
    def cases(number: int) -> Column:
        return F.size(F.filter("by_form", lambda span: span.kind == number)).cast("bigint")

    counts = [cases(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return find_personal_data(documents).select(
        "doc_id", *counts, F.sha2(written(F.col("by_form")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all personal data in their texts masked, and all their columns.
    Texts without any, null ones included, stay as they are."""
    found = (_found(documents).where(F.size("spans") > 0).groupBy("doc_id", "text_hash")
             .agg(F.first("spans").alias("found_spans")).withColumnRenamed("doc_id", "found_id"))
    masked = F.udf(lambda text, spans: mask(text, spans) if spans else text, "string", useArrow=True)
    same = (F.xxhash64(documents["text"]) == found["text_hash"]) & documents["doc_id"].eqNullSafe(found["found_id"])
    others = [documents[name] if name != "text" else masked(documents["text"], found["found_spans"]).alias("text")
              for name in documents.columns]
    return documents.join(found, same, "left").select(others)

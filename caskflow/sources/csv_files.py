"""Read headed CSV files in parallel, also large ones whose quoted texts hold line breaks.

Spark splits a file at line ends. A line end inside quotes is not the end of a row, and a task
can't know whether its split starts inside quotes. So the splits are read twice. First each
tells in which state it ends for either state at its start. Going through these few facts in
file order gives the true start of each split. Then every task puts its own rows together, and
only the rows that lie across splits are joined from their pieces.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Headed CSV files in which texts keep quotes, line breaks and outer blanks.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+')
#: A line in which every quoted field also ends.
_WHOLE = re.compile(rf'(?:(?:"{_CLOSING.pattern}|(?!")[^,]*+)(?:,|$))*+$')


def ends_open(line: str, open_: bool) -> bool:
    """Whether quotes are open at the end of a line, given whether they are at its start."""
    if open_:
        closing = _CLOSING.match(line)
        if not closing:
            return True
        if closing.end() == len(line):
            return False
        line = line[closing.end() + 1 :]
    return not _WHOLE.match(line)


def _split_slices(batches):
    """(file, start of the split, rows) for every stretch of rows from one split."""
    for batch in batches:
        file, start = batch.column("file"), batch.column("start")
        changed = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1])) if batch.num_rows > 1 else pa.array([], pa.bool_())
        cuts = [0, *(place.as_py() + 1 for place in pc.indices_nonzero(changed)), batch.num_rows] if batch.num_rows else []
        for low, high in zip(cuts, cuts[1:]):
            yield file[low].as_py(), start[low].as_py(), batch.column("value").slice(low, high - low)


def _quoted(lines: pa.Array) -> pa.Array:
    return lines.filter(pc.match_substring(lines, '"'))


def _facts(batches):
    """For every split, whether it ends inside quotes if it starts outside or inside them,
    whether quotes close in it at all in the second case, and whether it has line breaks in
    texts."""
    facts: dict[tuple[str, int], list[bool]] = {}
    for file, start, lines in _split_slices(batches):
        state = facts.setdefault((file, start), [False, True, False, False])
        state[3] |= pc.any(pc.match_substring(lines, "\r")).as_py()
        for line in _quoted(lines).to_pylist():  # other lines change no state
            state[0], state[1] = ends_open(line, state[0]), ends_open(line, state[1])
            state[2] |= not state[1]
            state[3] |= state[0]
    names = ("from_outside", "from_inside", "closes", "breaks")
    yield pa.RecordBatch.from_pylist(
        [{"file": file, "start": start, **dict(zip(names, state))} for (file, start), state in facts.items()],
        pa.schema([("file", pa.string()), ("start", pa.int64()), *((name, pa.bool_()) for name in names)]))


def _open_starts(facts: list) -> dict[tuple[str, int], int]:
    """The splits that start inside quotes, each with the start of the split in which that row
    began."""
    found, file, inside, owner = {}, None, False, 0
    for split in sorted(facts):
        if split.file != file:
            file, inside = split.file, False
        if inside:
            found[split.file, split.start] = owner
        ends = split.from_inside if inside else split.from_outside
        if ends and (split.closes or not inside):
            owner = split.start
        inside = ends
    return found


def _rows(open_starts: dict[tuple[str, int], int]):
    """Function of lines that puts the rows of each split together: (value, file, start, owner,
    first). ``owner`` is null for whole rows; pieces have the start of the split in which
    their row began. ``first`` marks the first row of a file."""

    def batch(values, key, owner, first):
        count = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, pa.string()), pa.array([key[0]] * count), pa.array([key[1]] * count, pa.int64()),
             pa.array([owner] * count, pa.int64()), pa.array([first and place == 0 for place in range(count)], pa.bool_())],
            ["value", "file", "start", "owner", "first"])

    def run(batches):
        key, waiting, inside, owner, first = None, [], False, None, False
        for file, start, lines in _split_slices(batches):
            if (file, start) != key:
                if waiting:
                    yield batch(["\n".join(waiting)], key, key[1] if owner is None else owner, first)
                key, waiting, first = (file, start), [], start == 0
                owner = open_starts.get(key)  # stays set until the row that began elsewhere ends
                inside = owner is not None
            if not inside and not any(ends_open(line, False) for line in _quoted(lines).to_pylist()):
                yield batch(lines, key, None, first)
                first = False
                continue
            whole = []
            for line in lines.to_pylist():
                waiting.append(line)
                if '"' in line:
                    inside = ends_open(line, inside)
                if not inside:
                    if owner is None:
                        whole.append("\n".join(waiting))
                    else:
                        yield batch(["\n".join(waiting)], key, owner, first)
                        owner, first = None, False
                    waiting = []
            if whole:
                yield batch(whole, key, None, first)
                first = False
        if waiting:
            yield batch(["\n".join(waiting)], key, key[1] if owner is None else owner, first)

    return run


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the headed CSV files at ``path`` as text.

    Fields may be quoted, with doubled quotes inside; line breaks in quoted fields are read as
    a line feed. Every file has the same header. If no text has line breaks, Spark's own reader
    takes the files in splits; otherwise the rows are put together as described above.
    Rows come in no particular order.
    """
    lines = (spark.read.option("lineSep", "\n").text(path).select(
        F.expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)").alias("value"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")))
    # one row per split, as many as there are tasks
    facts = lines.mapInArrow(_facts, "file string, start long, from_outside boolean, from_inside boolean, closes boolean, breaks boolean").collect()
    if not any(split.breaks for split in facts):
        return spark.read.options(**CSV_OPTIONS).csv(path)
    columns = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns
    rows = lines.mapInArrow(_rows(_open_starts(facts)), "value string, file string, start long, owner long, first boolean")
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda piece: piece.value)
    joined = (rows.where("owner IS NOT NULL").groupBy("file", "owner")
              .agg(F.array_join(pieces, "\n").alias("value"), F.max("first").alias("first")))
    schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in columns)
    options = {name: str(value).lower() for name, value in CSV_OPTIONS.items() if name != "header"}
    return (rows.where("owner IS NULL").select("value", "first").union(joined.select("value", "first"))
            .where("NOT first AND value != ''")
            .select(F.from_csv("value", schema, options).alias("row")).select("row.*"))


"""CSV files read in many splits give the rows that one task reads. All texts are made up."""

from __future__ import annotations

import csv
import random

import pytest

from caskflow.sources.csv_files import CSV_OPTIONS, ends_open, read_csv


@pytest.fixture
def small_splits(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "30"}
    before = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def made_rows(seed, breaks):
    rng = random.Random(seed)
    texts = ["", " padded ", "plain", 'said ""', '"quoted"', "a,b", "é", '"', "x" * 80, "N/A"]
    texts += ["two\nlines", '\n"\n', "\n\n\n", "line,\n" * 150] if breaks else []
    return [[str(n), rng.choice(texts), rng.choice(texts)] for n in range(150)]


@pytest.mark.parametrize("breaks", [False, True])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_files_give_the_same_rows(spark, small_splits, tmp_path, breaks, ending, quoting):
    expected = []
    for part in range(2):
        rows = made_rows(part, breaks)
        with open(tmp_path / f"{part}.csv", "w", newline="") as out:
            writer = csv.writer(out, lineterminator=ending, quoting=quoting)
            writer.writerows([["id", "a text", "b`c"], *rows])
        expected += rows
    found = read_csv(spark, str(tmp_path))
    assert found.columns == ["id", "a text", "b`c"]
    assert found.rdd.getNumPartitions() > 20
    whole = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert sorted([c or "" for c in row] for row in found.collect()) == sorted(expected)


def test_quotes_inside_unquoted_texts_open_nothing(spark, small_splits, tmp_path):
    (tmp_path / "a.csv").write_text('id,size\n' + '1,5" pipe\n2,"two\nlines"\n3,"a"b\n\n' * 40)
    rows = sorted(map(tuple, read_csv(spark, str(tmp_path)).collect()), key=str)
    assert rows == sorted([("1", '5" pipe'), ("2", "two\nlines"), ("3", '"a"b')] * 40)


@pytest.mark.parametrize("line, outside, inside", [
    ("a,b", False, True), ('"a', True, False), ('a"', False, False), ('","', False, True), ('""', False, True), ('"a""', True, False), ("", False, True)])
def test_state_at_the_end_of_a_line(line, outside, inside):
    assert (ends_open(line, False), ends_open(line, True)) == (outside, inside)


def test_long_text_with_many_quotes(spark, tmp_path):
    text = '"' * 50_000 + "\n" + "a," * 50_000
    with open(tmp_path / "a.csv", "w", newline="") as out:
        csv.writer(out).writerows([["id", "b"], ["1", text], ["2", "b"]])
    assert sorted(map(tuple, read_csv(spark, str(tmp_path)).collect())) == [("1", text), ("2", "b")]


def test_only_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,b\n")
    found = read_csv(spark, str(tmp_path))
    assert (found.columns, found.count()) == (["id", "b"], 0)

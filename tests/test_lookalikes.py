"""Alike names against a comparison of all pairs."""

from __future__ import annotations

import random

from caskflow.operators.lookalikes import similar_names, vendor_name_lookalikes


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_names():
    """Names made up for the test: edited copies of a few, short ones and repeated letters."""
    rng = random.Random(7)
    names = {"a", "b", "ab", "abcd", "abce", "abcde", "abcdf", "é" * 10, "é" * 12, "e" * 10, "𝔸bcde"}
    for _ in range(25):
        base = [rng.choice("abc é") for _ in range(rng.choice((5, 9, 10, 16, 24, 40)))]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.randrange(len(base) // 4 + 2)):
                place = rng.randrange(len(copy))
                copy[place : place + rng.randrange(2)] = [rng.choice("abc é")] * rng.randrange(2)
            names.add("".join(copy))
    return sorted(names - {""})


def test_all_alike_names_are_found(spark):
    names = made_names()
    expected = {(a, b, d) for n, a in enumerate(names) for b in names[:n] if 5 * (d := distance(a, b)) <= max(len(a), len(b))}
    found = [(*sorted((r.name, r.other), reverse=True), r.Distance) for r in similar_names(spark.createDataFrame([(n,) for n in names * 2], "name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 300


def test_pairs_of_vendors(spark):
    rows = [(1, "Old Oak Cellars"), (1, "OAK"), (2, "old oak cellar"), (3, "Oak"), (4, "Elsewhere"), (2, "Old Oak Cellars")]
    counts = spark.createDataFrame(rows, "VendorNumber long, VendorName string")
    canonical = spark.createDataFrame([(1, "Old Oak Cellars"), (2, "old oak cellar"), (3, "Oak"), (4, "Elsewhere")], "VendorNumber long, VendorName string")
    assert sorted(map(tuple, vendor_name_lookalikes(counts, canonical).collect())) == [
        (1, "Old Oak Cellars", 2, "old oak cellar", 0), (1, "Old Oak Cellars", 3, "Oak", 0)]

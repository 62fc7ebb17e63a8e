"""Groups of vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from caskflow.llm import vector_duplicates
from caskflow.llm.cap_filters import codes
from caskflow.llm.vector_duplicates import vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def expected(rows):
    """rows: (vec_id, vector, label); ids are different and not null."""
    ids = [i for i, _, _ in rows]
    links, root = {i: 0 for i in ids}, {i: i for i in ids}
    usable = [(i, np.array(v, float), g) for i, v, g in rows
              if g is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    for n, (i, a, g) in enumerate(usable):
        for j, b, h in usable[n + 1 :]:
            if g == h and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {(i, links[i], root[i], root[i] == i) for i in ids}


def made_vectors():
    random = np.random.default_rng(3)
    rows = []
    for size, noise in ((40, 0.05), (25, 0.25), (25, 0.3), (1, 0), (12, 0.4), (60, 0.2)):
        centre = random.standard_normal(32)
        rows += [(centre + noise * random.standard_normal(32), int(random.integers(2))) for _ in range(size)]
    rows += [(random.standard_normal(32), 1) for _ in range(150)]
    rows = [(v.astype(np.float32).tolist(), g) for v, g in rows]
    copy = rows[0][0]
    rows += [(copy, rows[0][1])] * 3 + [([2 * c for c in copy], rows[0][1]), (copy, None), (copy, 7), ([-c for c in copy], rows[0][1])]
    rows += [(None, 0), ([], 0), ([0.0] * 32, 0), ([0.0] * 32, 0), ([math.nan] * 32, 0), ([math.nan] * 32, 0),
             ([None, *copy[1:]], 0), ([math.inf, *copy[1:]], 0), (copy[:16], 0), ([1.0, 2.0], 0), ([1.0, 2.1], 0)]
    order = random.permutation(len(rows))
    return [(int(10 * n + 5), *rows[k]) for n, k in enumerate(order)]


@pytest.mark.parametrize("sketch_block, vector_block", [(65_536, 8192), (5, 7)])
def test_groups_match_all_pairs(spark, monkeypatch, sketch_block, vector_block):
    monkeypatch.setattr(vector_duplicates, "SKETCH_BLOCK", sketch_block)
    monkeypatch.setattr(vector_duplicates, "VECTOR_BLOCK", vector_block)
    rows = made_vectors()
    found = vector_groups(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, [1.0, 2.0], 1, None), (4, [1.0, 2.0], 1, None), (None, [1.0, 2.0], 1, None), (9, [2.0, 4.0], 1, None)]
    found = vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(4, 3, 4, True), (4, 3, 4, True), (None, 3, None, True), (9, 3, 4, False)], key=str)
    assert vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_codes_catch_pairs_at_the_bound():
    random = np.random.default_rng(8)
    one, other = random.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.93 * one + math.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    filters = codes(64, 0.93, 1e-4)
    passed = [set(zip(*(part.tolist() for part in filters.passed(vectors)))) for vectors in (one, other)]
    assert len({row for row, _ in passed[0] & passed[1]}) >= 2990
    assert len(passed[0]) < 100 * 3000

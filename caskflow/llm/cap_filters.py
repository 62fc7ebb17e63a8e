"""Spherical caps around structured random directions, for finding close vectors.

A code turns the unit sphere by a random rotation, cuts the dimensions into two halves and has
random codewords for each. Every pair of codewords is a filter direction, so a few hundred
codewords make tens of thousands of directions. A vector passes the filters whose direction
it exceeds a threshold on; these are listed by joining only those codewords of the halves that
can reach the threshold together. Close vectors pass a common filter of a code with
probability ``CAUGHT``; as many codes are used as it takes to miss a pair at the similarity
bound with probability ``miss`` at most.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Share of the pairs at the bound that one code catches.
CAUGHT = 0.3
#: Codewords of a half, for vectors of 64 dimensions or more.
MOST_CODEWORDS = 256
#: Random pairs at the bound that the threshold is set from.
TRIALS = 1500


class Codes(NamedTuple):
    """Rotations (code, dimension, dimension), codewords of both halves and the threshold."""

    turns: np.ndarray
    left: np.ndarray
    right: np.ndarray
    threshold: float

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of all filters that unit vectors pass, numbered over all codes."""
        vectors, rows, filters = vectors.astype(np.float32), [], []
        for code, turn in enumerate(self.turns):
            first, second = _products(vectors @ turn, self.left, self.right)
            row, word = np.nonzero(first >= self.threshold - second.max(axis=1, keepdims=True))
            place, other = np.nonzero(second[row] >= self.threshold - first[row, word][:, None])
            rows.append(row[place])
            filters.append((code * len(self.left) + word[place]) * len(self.right) + other)
        return np.concatenate(rows), np.concatenate(filters)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _products(vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half = left.shape[1]
    return vectors[:, :half] @ left.T, vectors[:, half:] @ right.T


@lru_cache(maxsize=8)
def codes(dimensions: int, cosine: float, miss: float) -> Codes:
    """The same codes in every process, for vectors of ``dimensions`` numbers. The threshold is
    the highest that still catches ``CAUGHT`` of random pairs whose cosine is ``cosine``."""
    random = np.random.default_rng(dimensions)
    number = math.ceil(math.log(miss) / math.log(1 - CAUGHT))
    words = min(MOST_CODEWORDS, 2 ** (1 + dimensions // 8))
    half = (dimensions + 1) // 2
    left = _unit(random.standard_normal((words, half))) / math.sqrt(2)
    right = _unit(random.standard_normal((words, max(1, dimensions - half)))) / math.sqrt(2)
    right = right[:, : dimensions - half]
    one, other = _unit(random.standard_normal((2, TRIALS, dimensions)))
    if dimensions > 1:
        other = _unit(other - (one * other).sum(axis=1, keepdims=True) * one)
        other = cosine * one + math.sqrt(1 - cosine**2) * other
    best = np.empty(TRIALS)
    pairs = zip(*_products(one, left, right), *_products(other, left, right))
    for trial, (a, b, c, d) in enumerate(pairs):
        best[trial] = np.minimum(a[:, None] + b, c[:, None] + d).max()
    turns, scales = np.linalg.qr(random.standard_normal((number, dimensions, dimensions)))
    turns = turns * np.sign(np.einsum("nii->ni", scales))[:, None]  # makes all rotations equally likely
    single = (part.astype(np.float32) for part in (turns, left, right))
    return Codes(*single, float(np.quantile(best, 1 - CAUGHT)))

"""A generalised additive model with pairwise interactions, for yes-or-no labels.

Every feature is cut into bins at quantiles of the training rows. Boosting cycles through
the features; each step fits a shallow tree on one feature to what the model still gets
wrong and adds it to that feature's lookup table. Then the pairs of features that explain
most of the rest get tables of their own in the same way. A score is a sum of table
entries, so the effect of each feature can be read off, and scoring is indexing.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 32, 8
CYCLES, PAIR_CYCLES, PAIRS = 150, 60, 6
RATE, SPLITS, PENALTY = 0.1, 2, 1.0


def _tree(slope: np.ndarray, weight: np.ndarray, splits: int = SPLITS) -> np.ndarray:
    """The step for each bin of a tree with up to 2 ** splits leaves, fitted to the bins'
    sums of slopes and weights."""
    best, cut = 0.0, None
    if splits and len(slope) > 1:
        left_slope, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = (left_slope**2 / (left_weight + PENALTY)
                + (slope.sum() - left_slope) ** 2 / (weight.sum() - left_weight + PENALTY)
                - slope.sum() ** 2 / (weight.sum() + PENALTY))
        best, cut = gain.max(), int(gain.argmax()) + 1
    if best <= 1e-9:
        return np.full(len(slope), -slope.sum() / (weight.sum() + PENALTY))
    return np.concatenate([_tree(slope[:cut], weight[:cut], splits - 1), _tree(slope[cut:], weight[cut:], splits - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree on two features: the best cut of the first, then of the second on each side."""
    best, out = -1.0, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        sides = [_tree(part.sum(axis=0), load.sum(axis=0), 1) for part, load in
                 ((slope[:cut], weight[:cut]), (slope[cut:], weight[cut:]))]
        step = np.concatenate([np.tile(sides[0], (cut, 1)), np.tile(sides[1], (len(slope) - cut, 1))])
        gain = -(slope * step).sum() - (weight * step**2).sum() / 2
        if gain > best:
            best, out = gain, step
    return out


@dataclass(frozen=True)
class AdditiveModel:
    """``tables[f][bin]`` adds to the log-odds, and so does ``pairs[f, g][bin of f, bin of g]``."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cut, features[:, n], side="right") for n, cut in enumerate(self.cuts)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        if not len(features):
            return np.zeros(0)
        bins, total = self.bins(features), np.full(len(features), self.base)
        for feature, table in enumerate(self.tables):
            total += table[bins[:, feature]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit on a row of features per label. With labels of one kind only, or none, every score
    is close to their share, counting one more of each kind."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    columns = range(features.shape[1])
    cuts = [np.unique(np.quantile(features[:, n], quantiles)) if len(features) else np.zeros(0) for n in columns]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(BINS) for _ in columns], {})
    if not 0 < labels.sum() < len(labels):
        return model
    bins, total = model.bins(features), np.full(len(labels), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return chance - labels, chance * (1 - chance)

    for _ in range(CYCLES):
        for n in columns:
            slope, weight = (np.bincount(bins[:, n], part, BINS) for part in errors())
            step = RATE * _tree(slope, weight)
            model.tables[n][:] += step
            total += step[bins[:, n]]

    cells = {(a, b): (bins[:, a] * PAIR_BINS // BINS) * PAIR_BINS + bins[:, b] * PAIR_BINS // BINS
             for a, b in combinations(columns, 2)}

    def pair_step(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        slope, weight = (np.bincount(cells[pair], part, PAIR_BINS**2).reshape(PAIR_BINS, -1) for part in errors())
        step = _pair_tree(slope, weight)
        return -(slope * step).sum(), step

    chosen = sorted(cells, key=lambda pair: -pair_step(pair)[0])[:PAIRS]
    model.pairs.update({pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen})
    for _ in range(PAIR_CYCLES):
        for pair in chosen:
            step = RATE * pair_step(pair)[1]
            model.pairs[pair][:] += step
            total += step.ravel()[cells[pair]]
    return model

"""The trie gives back every value that it was made of, and nothing else."""

from __future__ import annotations

import numpy as np
import pytest

from caskflow.llm.ngram_trie import STEP, EliasFano, PairTrie


@pytest.mark.parametrize("top", [1, 50, 1 << 20, (1 << 64) - 1])
@pytest.mark.parametrize("count", [1, 2, 63, 64, 1000])
def test_sequences(top, count):
    values = np.sort(np.random.default_rng(count).integers(0, top, count, dtype=np.uint64, endpoint=True))
    assert (EliasFano.of(values)[np.arange(count)] == values).all()


def test_pairs(tmp_path):
    random = np.random.default_rng(3)
    contexts = np.unique(random.integers(0, 1 << 63, 300, dtype=np.uint64))
    lists = [np.unique(random.integers(0, 1 << 32, n % 7 + (n == 5) * 5000 + 1, dtype=np.uint64)) for n in range(len(contexts))]
    pointers = np.concatenate(([0], np.cumsum([len(x) for x in lists])))
    logs = -random.random(pointers[-1]) * 9
    trie = PairTrie.write(str(tmp_path), contexts, pointers, np.concatenate(lists), -np.ones(len(contexts)), logs)
    places = trie.contexts(contexts)
    assert (places == np.arange(len(contexts))).all() and (trie.contexts(contexts + np.uint64(1)) == -1).all()
    owners = np.repeat(places, np.diff(pointers))
    found = trie.successors(owners, np.concatenate(lists))
    assert (found == np.arange(pointers[-1])).all()
    assert np.abs(trie.successor_logs[found] * -STEP - logs).max() <= STEP
    assert (trie.successors(np.zeros(1, np.int64), np.array([7], np.uint64)) == -1).all()


def test_empty_trie(tmp_path):
    none = np.zeros(0, np.uint64)
    trie = PairTrie.write(str(tmp_path), none, np.zeros(1, np.int64), none, np.zeros(0), np.zeros(0))
    assert trie.contexts(np.array([5], np.uint64)).tolist() == [-1]

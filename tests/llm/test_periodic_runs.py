"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random
import time

import numpy as np

from permway.llm.periodic_runs import with_runs, word_runs
from corpora import ODD, documents


def plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q) and (start, i) not in found:
                    found[start, i] = q
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_those_of_all_periods():
    rng = random.Random(8)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(1, 90):
            unit = [rng.randrange(rng.choice((2, 3, 30))) for _ in range(rng.randrange(1, 9))]
            words += (unit * 12)[:rng.randrange(1, 6 * len(unit) + 1)]
        assert word_runs(np.array(words)) == plain_runs(words), words


def test_runs_of_runs():
    unit = [1] * 7 + [2, 3] * 5
    words = [9, *unit * 5, 8, *unit * 4, 9]
    assert word_runs(np.array(words)) == plain_runs(words)


def test_long_runs_take_seconds():
    start = time.monotonic()
    assert word_runs(np.zeros(1_000_000, dtype=np.int64)) == [(0, 1_000_000, 1)]
    assert word_runs(np.arange(1_000_000) % 70_000) == [(0, 1_000_000, 70_000)]
    assert time.monotonic() - start < 60


def test_repeats_collapse(documents):
    # a no-break space separates no words
    rows = [(20, "a b\xa0c " * 5 + "end"), (21, "x " * 6), (22, "x\ty\n" * 3), *ODD]
    got = {r.doc_id: r for r in with_runs(documents(rows, extra=["runs", "own"])).collect()}
    assert [tuple(r) for r in got[20].runs] == [(0, 10, 2)] and got[20].collapsed == "a b\xa0c end" and got[20].n_words == 11
    assert [tuple(r) for r in got[21].runs] == [(0, 6, 1)] and got[21].collapsed == "x"
    assert got[22].runs == [] and got[22].collapsed == "x y x y x y"
    assert (got[1].n_words, got[1].collapsed) == (got[2].n_words, got[2].collapsed) == (0, "")
    assert got[7].collapsed == "word" and got[7].own == "x"
    assert with_runs(documents([])).count() == 0

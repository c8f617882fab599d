"""Periodic runs of words: stretches where a phrase repeats back to back, at least four times.

A run is a stretch of words with smallest period q (words q apart are
identical), at least six words and four periods long, that no neighbouring
word extends.  Words that can lie in one recur within its period over three
periods on end; other words are skipped.  The stretches that remain are
compressed by Re-Pair: frequent pairs of neighbours are replaced by new
symbols until one symbol is left.  Every run lies in the stretch of a symbol
and crosses the border between its two parts, so the runs across that border
are computed once per symbol and carried to all places where it was put.
Pieces of one run found in several symbols are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from permway.llm.components import slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
_FAR = np.iinfo(np.int64).max // 8
_RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])
_ARROW_RUN = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])


def _to_last(ids: np.ndarray) -> np.ndarray:
    """For every word, the distance to its last occurrence before."""
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    distance = np.full(len(ids), _FAR)
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    return distance


def _stretches(distance: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches that hold all runs, by the distances to the last occurrences."""
    found, reach = [], 1
    while (LEAST_PERIODS - 1) * reach < len(distance):
        # runs of a period from reach to 2 * reach - 1
        breaks = np.concatenate([[-1], np.flatnonzero(distance >= 2 * reach), [len(distance)]])
        at = np.flatnonzero(np.diff(breaks) > max((LEAST_PERIODS - 1) * reach, LEAST_WORDS - 2 * reach + 1))
        found += zip(np.maximum(breaks[at] + 2 - 2 * reach, 0).tolist(), breaks[at + 1].tolist())
        reach *= 2
    merged = []
    for low, high in sorted(found):
        if merged and low <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(high, merged[-1][1])
        else:
            merged.append((low, high))
    return merged


def _symbols(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Compress a sequence by Re-Pair, and give every sweep's replacements: (symbol, start, middle, end) and the first place of each symbol.

    A sweep replaces every pair that is more frequent than those it overlaps,
    by powers of two, with ties in random order, so that few sweeps are
    needed.  Once no pair repeats, neighbours are joined two by two.
    """
    starts, lengths = np.arange(len(ids)), np.ones(len(ids), dtype=np.int64)
    ids = np.unique(ids, return_inverse=True)[1].astype(np.int64)
    while len(ids) > 1:
        pairs, kind, count = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True, return_counts=True)
        if count.max() > 1:
            rank = np.frexp(count)[1] * len(pairs) + np.random.default_rng(len(ids)).permutation(len(pairs))
            rank = np.concatenate([[-1], np.where(count > 1, rank, -1)[kind], [-1]])
            best = np.flatnonzero((rank[1:-1] >= 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:]))
            # equal pairs that overlap: every other one
            first = np.concatenate([[True], np.diff(best) > 1])
            best = best[(best - best[first][np.cumsum(first) - 1]) % 2 == 0]
        else:
            best = np.arange(0, len(ids) - 1, 2)
        made, place, symbol = np.unique(kind[best], return_index=True, return_inverse=True)
        middle = starts[best + 1]
        lengths[best] += lengths[best + 1]
        yield symbol, starts[best], middle, starts[best] + lengths[best], place
        ids[best] = ids.max() + 1 + symbol
        ids, starts, lengths = (np.delete(x, best + 1) for x in (ids, starts, lengths))
        ids = np.unique(ids, return_inverse=True)[1]


def _across(ids: np.ndarray, before: list[int], after: list[int], low: int, middle: int, high: int) -> list[tuple[int, int, int]]:
    """The (start, end, period) of all runs in ids[low:high] that cross ``middle``.

    Two periods or more lie on one side of it.  A side that already repeats
    with a smaller period as far as that repeats with no other.
    """
    found = []
    for chain, at, side in ((before, middle - 1, -1), (after, middle, 1)):
        known, other = 0, chain[at]
        while low <= other < high:
            q = abs(at - other)
            near = middle + 2 * q * side
            if LEAST_PERIODS * q > high - low or not low <= near <= high:
                break
            a, b = min(near, middle), max(near, middle)
            if 2 * q > known and np.array_equal(ids[a:b - q], ids[a + q:b]):
                left = np.flatnonzero(ids[low:a] != ids[low + q:a + q])
                right = np.flatnonzero(ids[b:high] != ids[b - q:high - q])
                start = low + int(left[-1]) + 1 if len(left) else low
                end = b + int(right[0]) if len(right) else high
                known = abs((start if side < 0 else end) - middle)
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.append((start, end, q))
            other = chain[other]
    return found


def word_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a sequence of word numbers, in order."""
    last = _to_last(ids)
    pieces = []
    for low, high in _stretches(last):
        part = ids[low:high]
        back = _to_last(part)
        ahead = _to_last(part[::-1])[::-1]
        before, after = (np.arange(len(part)) - back).tolist(), (np.arange(len(part)) + ahead).tolist()
        for symbol, start, middle, end, place in _symbols(part):
            size = (end - start)[place]
            near = np.minimum(back[middle[place] - 1], ahead[middle[place]])
            for s in np.flatnonzero((size >= LEAST_WORDS) & (near * LEAST_PERIODS <= size)).tolist():
                i = place[s]
                for a, b, q in _across(part, before, after, int(start[i]), int(middle[i]), int(end[i])):
                    shift = low - int(start[i])
                    pieces += [(q, a + shift + p, b + shift + p) for p in start[symbol == s].tolist()]
    runs = []
    for q, start, end in sorted(set(pieces)):
        # two pieces with a period in common belong to one run
        if runs and runs[-1][2] == q and start <= runs[-1][0] + runs[-1][1] - q:
            runs[-1] = runs[-1][0], max(runs[-1][1], end - runs[-1][0]), q
        else:
            runs.append((start, end - start, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


class _Numbers(dict):
    """Words numbered as they come."""

    first = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.first + len(self)
        return number


def _searched(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For every text the number of its words, its runs, and its words but the repeats."""
    known, words, ids = _Numbers(), [], []
    for text in texts:
        # words of different texts get different numbers
        known.first += len(known)
        known.clear()
        words.append(text.split())
        ids.append(np.fromiter(map(known.__getitem__, words[-1]), dtype=np.int64, count=len(words[-1])))
    ends = np.cumsum([0, *map(len, ids)])
    runs = word_runs(np.concatenate(ids))
    at = 0
    for own, start, end in zip(words, ends.tolist(), ends[1:].tolist()):
        inside = []
        while at < len(runs) and runs[at][0] < end:
            inside.append((runs[at][0] - start, *runs[at][1:]))
            at += 1
        if inside:
            keep = np.ones(len(own), dtype=bool)
            for first, length, period in inside:
                keep[first + period:first + length] = False
            yield len(own), inside, b" ".join([own[i] for i in np.flatnonzero(keep)])
        else:
            yield len(own), inside, b" ".join(own)


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column text) and its periodic runs.

    Words are separated by ASCII white space and compared as they are.  Adds
    n_words, ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed``: the words joined by single spaces, without
    those that a run holds after its first period.  Columns of these names
    are replaced.  A null text has no words.
    """
    own = [c for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    docs = docs.select(*[docs[c] for c in own])
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, own.index("text")):
            texts = batch.column(own.index("text")).cast(pa.binary())
            found = list(_searched([t or b"" for t in texts.to_pylist()]))
            flat = np.array([r for _, runs, _ in found for r in runs], dtype=np.int64).reshape(-1, 3)
            runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(r) for _, r, _ in found)]), pa.int32()),
                                            pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(_ARROW_RUN)))
            columns = [pa.array([n for n, _, _ in found], pa.int64()), runs, pa.array([c for _, _, c in found], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*own, "n_words", "runs", "collapsed"])

    return docs.mapInArrow(searched, schema)

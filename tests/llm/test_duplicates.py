"""SimHash groups, Golay keys and weighted fingerprints against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from permway.llm import simhash
from permway.llm.components import components
from permway.llm.weighted_sampling import fingerprint, likeness, samples
from corpora import ODD, documents


def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(3)
    for flips in range(5):
        a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
        b = a.copy()
        for i in range(len(b)):
            for bit in rng.choice(64, flips, replace=False):
                b[i] ^= np.uint64(1) << np.uint64(bit)
        ka, kb = simhash.golay_keys(a), simhash.golay_keys(b)
        assert all(set(x) & set(y) for x, y in zip(ka.tolist(), kb.tolist()))


def plain_groups(prints):
    """The smallest fingerprint reachable from each over pairs within four bits, for all that have such a pair."""
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    linked = set()
    for a, b in combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= 4:
            linked |= {a, b}
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {p: top(p) for p in linked}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(63) for _ in range(40)}
    flipped = lambda p, n: p ^ sum(1 << b for b in rng.sample(range(63), n))
    for p in list(prints):
        prints |= {flipped(p, n) for n in (1, 3, 4, 5)}
    # two crowds whose middles are eight bits apart, so that some of their members link and most do not
    middle = rng.getrandbits(63)
    for m in (middle, flipped(middle, 8)):
        prints |= {flipped(m, rng.choice((1, 2, 3, 4, 5, 6))) for _ in range(150)}
    got = dict(map(tuple, simhash.near_groups(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()))
    assert got == plain_groups(prints)


def test_a_crowd_under_one_key_is_grouped_without_comparing_it(spark):
    rng = random.Random(8)
    # all share the upper 46 bits, so that every one of them meets every other under the same keys
    top = rng.getrandbits(45) << 18
    prints = {top | rng.getrandbits(18) for _ in range(200)}
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    for gathered in (20, 1_000):
        assert dict(map(tuple, simhash.near_groups(frame, gathered).collect())) == plain_groups(prints)


def test_links_under_a_key_follow_its_fingerprints_not_their_pairs():
    # one key over several batches, all near each other; then a key with too many to compare
    near = np.array([1 << i for i in range(60)])
    rows = [(7, p) for p in near.tolist()] + [(8, p) for p in range(1000, 1300)] + [(9, 5), (9, 4)]
    batches = [pa.RecordBatch.from_pydict({"key": [k for k, _ in part], "fp": [p for _, p in part]}) for part in (rows[i:i + 50] for i in range(0, len(rows), 50))]
    links = [tuple(r.values()) for b in simhash._compared(100)(iter(batches)) for r in b.to_pylist()]
    assert sorted(x for x in links if x[1] is not None) == sorted([(5, 4), *((p, 1) for p in near.tolist()[1:])])
    assert {a for a, b in links if b is None} == set(range(1000, 1300))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([*((i, i + 1) for i in range(50)), (70, 60), (5, 5), (None, 3)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {**{i: 0 for i in range(51)}, 60: 60, 70: 60}


def test_one_document_of_each_group_stays(documents):
    kept = simhash.keep_first(documents([*ODD, (4, "a")], extra=["fp", "first"]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7]
    assert kept.columns[-2:] == ["fp", "first"]
    assert simhash.keep_first(documents([])).count() == 0


def test_likeness_estimates_the_overlap_of_weights(documents):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(8)) for _ in range(900)]
    texts = documents([(1, " ".join(words[:600])), (2, " ".join(words[300:])), (3, " ".join(words[:600])), *((i + 10, t) for i, t in ODD)])
    got = {r.doc_id: r for r in samples(texts, ["doc_id"]).select("doc_id", "samples", fingerprint(F.col("samples")).alias("print")).collect()}
    assert got[1].print == got[3].print and got[11].print == got[12].print == ""
    pair = documents([(1, "")]).select(*[F.array(*map(F.lit, got[i].samples)).alias(n) for i, n in ((1, "a"), (2, "b"))])
    assert abs(pair.select(likeness(F.col("a"), F.col("b"))).first()[0] - 1 / 3) < 0.2


def test_a_few_heavy_words_count_by_their_weight(documents):
    # made-up texts: one long word, often repeated, outweighs forty short ones
    rng = random.Random(6)
    short = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(80)]
    heavy = "incomprehensibilities "
    texts = documents([(1, heavy * 10 + " ".join(short[:40])), (2, heavy * 8 + " ".join(short[40:]))])
    got = {r.doc_id: r.samples for r in samples(texts, ["doc_id"]).collect()}
    pair = documents([(1, "")]).select(*[F.array(*map(F.lit, got[i])).alias(n) for i, n in ((1, "a"), (2, "b"))])
    true = 8 * 21 ** 2 / (10 * 21 ** 2 + 80 * 4 ** 2)
    assert abs(pair.select(likeness(F.col("a"), F.col("b"))).first()[0] - true) < 0.2


def test_fingerprints_use_no_python(documents):
    plan = samples(documents(ODD), ["doc_id"])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan

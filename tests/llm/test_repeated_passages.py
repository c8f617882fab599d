"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from permway.llm.repeated_passages import WIDTH, without_repeats
from corpora import ODD, documents


def plain(texts):
    """(repeated stretches, bytes kept) of every text."""
    bodies = [(t or "").encode() for t in texts]
    often = Counter(b[i:i + WIDTH] for b in bodies for i in range(len(b) - WIDTH + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - WIDTH + 1):
            if often[b[i:i + WIDTH]] > 1:
                gone[i:i + WIDTH] = b"\1" * WIDTH
        edges = [i for i in range(len(b) + 1) if (gone[i] if i < len(b) else 0) != (gone[i - 1] if i else 0)]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(b, gone) if not g)))
    return out


def corpus():
    """Made-up texts that share passages of about the least length, with copies, zero bytes and periods."""
    rng = random.Random(11)
    prose = "".join(rng.choice("abcdefgh é\0") for _ in range(6000))
    other = lambda n: "".join(rng.choice("ijklmnop ") for _ in range(n))
    texts = []
    for i in range(60):
        at, n = rng.randrange(3000), rng.choice((250, 340, 399, 400, 401, 450, 900, 2000))
        texts.append(other(rng.randrange(300)) + prose[at:at + n] + other(rng.randrange(300)))
    passage = prose[4000:4390]
    texts += [other(150) + passage + other(150) for _ in range(40)]
    texts += [other(450)] * 3 + [other(399)] * 2 + ["ab" * 400, "x" * 399, "y" * 401, "", None, texts[0] + "!" + texts[0]]
    return texts


@pytest.mark.parametrize("gathered", [10_000, 5])
def test_stretches_equal_those_of_counted_windows(documents, gathered):
    texts = corpus()
    got = {r.doc_id: r for r in without_repeats(documents(list(enumerate(texts)), extra=["kept", "key", "c0"]), gathered).collect()}
    assert len(got) == len(texts)
    for i, (stretches, kept) in enumerate(plain(texts)):
        assert [tuple(s) for s in got[i].repeated] == stretches, i
        assert got[i].kept == kept and got[i].key == "x"


def test_odd_rows(documents):
    got = without_repeats(documents([*ODD, (None, "b"), (4, "a")])).collect()
    assert len(got) == 9
    for row in got:
        assert row.kept == (b"" if row.doc_id == 7 else (row.text or "").encode())
    assert without_repeats(documents([])).count() == 0

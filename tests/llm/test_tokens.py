"""Tokenising operators against the tokenizers' own libraries, and exact round trips."""

from __future__ import annotations

import math
import os
import time
from collections import Counter

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from permway.llm import backoff_lm, byte_bpe, token_counts, token_files
from corpora import ODD, documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TEXTS = st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"], max_codepoint=0x2FFF), st.sampled_from(" \t\n'st12,.éß")), max_size=40)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_byte_bpe_equals_the_library(text):
    ids = byte_bpe.encode_text(text, RANKS)
    assert ids.tolist() == token_counts._encoding(RANKS).encode_ordinary(text)
    assert byte_bpe.decode_ids(ids, RANKS) == text.encode()


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_chunked_encoding_equals_the_whole_text(text):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    assert token_files.encode(text, path).tolist() == whole.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 2 ** 32 - 1), min_size=1, max_size=300))
def test_blocks_come_back_unchanged(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert token_files.unpack_block(token_files.pack_block(ids)).tolist() == ids.tolist()


def test_token_column_decodes_to_the_texts(documents):
    docs = byte_bpe.with_tokens(documents(ODD, extra=["token_ids"]), RANKS)
    back = docs.select("text", byte_bpe.decode(RANKS)("token_ids").alias("b")).collect()
    assert len(back) == len(ODD) and all(bytes(r.b) == (r.text or "").encode() for r in back)


def test_files_keep_the_order_of_documents(spark, documents, scratch):
    folder = os.path.join(scratch, "token-files")
    token_files.write(documents(ODD[::-1]), folder, os.path.join(FOLDER, "word_bpe_49k.json"), files=3)
    rows = token_files.with_starts(spark.read.parquet(folder)).orderBy("doc_id").collect()
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert rows[0].n_tokens == 1 and len(rows[-1].block_starts) == math.ceil(rows[-1].n_tokens / token_files.BLOCK)
    assert all(len(token_files.unpack(r.blocks, r.block_starts)) == r.n_tokens for r in rows)


def test_many_files_and_none(spark, documents, scratch):
    tokenizer = os.path.join(FOLDER, "word_bpe_49k.json")
    token_files.write(documents([*((i, f"text {i}") for i in range(700)), (None, "first")]), f"{scratch}/many-token-files", tokenizer, files=600)
    rows = token_files.with_starts(token_files.read(spark, f"{scratch}/many-token-files")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(700)] and len({r.file for r in rows}) > 300
    token_files.write(documents([]), f"{scratch}/no-token-files", tokenizer)
    assert token_files.with_starts(token_files.read(spark, f"{scratch}/no-token-files")).count() == 0


def test_long_words_equal_the_library_and_take_seconds():
    rng, start = np.random.default_rng(1), time.monotonic()
    library = tiktoken.Encoding("ranks", pat_str=r" ?\p{L}+", mergeable_ranks=byte_bpe._words(RANKS).ranks, special_tokens={})
    for size in (65, 80, 700, 5000):
        for letters in ("a", "ab", "aeinst", "éß中"):
            word = "".join(rng.choice(list(letters), size))
            assert byte_bpe.encode_text(word, RANKS).tolist() == library.encode_ordinary(word)
    assert byte_bpe.decode_ids(byte_bpe.encode_text("a" * 1_000_000, RANKS), RANKS) == b"a" * 1_000_000
    assert time.monotonic() - start < 60


def test_totals_follow_signed_changes_once(spark, documents, scratch):
    store = os.path.join(scratch, "totals")
    first, gone = documents(ODD), documents(ODD[4:5])
    assert token_counts.commit(store, "a", token_counts.changes(first, 1, RANKS))
    assert token_counts.commit(store, "b", token_counts.changes(gone, -1, RANKS))
    assert not token_counts.commit(store, "b", token_counts.changes(gone, -1, RANKS))
    total = token_counts.totals(spark, store, ["a", "b"]).collect()
    count = token_counts._encoding(RANKS).encode_ordinary
    assert [(r.documents, r.tokens) for r in total] == [(6, sum(len(count(t or "")) for i, t in ODD if i != 5))]


def test_backoff_scores_equal_a_plain_count(documents):
    rows = [*ODD[:6], (8, "same text again"), (9, "other text here")]
    encode = token_counts._encoding(RANKS).encode_ordinary
    start = token_counts._encoding(RANKS).n_vocab
    pairs = {i: list(zip([start, *encode(t or "")], encode(t or ""))) for i, t in rows}
    both = Counter(p for x in pairs.values() for p in x)
    before, now = Counter(), Counter()
    for (a, b), n in both.items():
        before[a] += n
        now[b] += n
    total = sum(both.values()) - 1

    def log(a, b):
        if both[a, b] > 1:
            return math.log((both[a, b] - 1) / (before[a] - 1))
        return math.log(0.4 * ((now[b] - 1) if now[b] > 1 else 0.4) / total)

    for frequent in (1 << 20, 2):
        got = {r.doc_id: r for r in backoff_lm.score(documents(rows), RANKS, frequent).collect()}
        assert all(abs(got[i].log_score - sum(log(*p) for p in x)) < 1e-6 and got[i].n_tokens == len(x) for i, x in pairs.items())

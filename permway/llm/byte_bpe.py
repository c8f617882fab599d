"""Byte-level BPE encoding and decoding.

A text is split into words by a pattern.  A word starts as an array of its
single bytes; the neighbours whose union has the lowest rank merge, over and
over, until no union has a rank.  Every process folds a distinct word once and
remembers its ids.  Decoding joins the bytes of the pieces.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from permway.llm.components import slices

#: Words that a process remembers twice over: those it met lately, and those met before these. Longer ones aren't remembered.
_REMEMBERED = 125_000
_LONG = 64
_NONE = sys.maxsize


def _class(kind: str, last: int) -> str:
    """The characters of a Unicode category up to ``last`` as ranges for a regular expression."""
    points = [i for i in range(last + 1) if unicodedata.category(chr(i))[0] == kind]
    runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1) if len(points) else []
    return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs)


@lru_cache(maxsize=2)
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Contractions, letters, numbers and other marks, each with a leading space; then white space.

    For texts without characters beyond ``last``: ranges that can't occur would only slow the search.
    """
    letter, number, space = _class("L", last), _class("N", last), r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def split_words(text: str) -> list[str]:
    """The words of a text, whose pieces never join."""
    plain = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
    return word_pattern(0xFFFF if plain else sys.maxunicode).findall(text)


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > _LONG:
        return _fold_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    unions = [ranks.get(word[i:i + 2], _NONE) for i in range(len(word) - 1)]
    while unions and (least := min(unions)) != _NONE:
        at = unions.index(least)
        parts[at] += parts.pop(at + 1)
        del unions[at]
        if at:
            unions[at - 1] = ranks.get(parts[at - 1] + parts[at], _NONE)
        if at < len(unions):
            unions[at] = ranks.get(parts[at] + parts[at + 1], _NONE)
    return [ranks[p] for p in parts]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long words: unions wait in a heap, and pieces know where their neighbours start."""
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the piece that starts here; 0 once it is merged away
    waiting = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = after[start]
        if not middle or middle == n or after[middle] != end:
            continue  # one of its parts has merged otherwise
        after[start], after[middle] = end, 0
        if end < n:
            before[end] = start
        for a, b in ((before[start], end), (start, after[end] if end < n else 0)):
            if a >= 0 and b and (rank := ranks.get(word[a:b])) is not None:
                heapq.heappush(waiting, (rank, a, b))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


class _Words(dict):
    """Word to its ids as unsigned 32-bit integers, folded when first asked for."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
        self.pieces = [b""] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            self.pieces[rank] = piece

        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = np.array(fold_merges(word.encode("utf-8", "replace"), self.ranks), dtype="<u4").tobytes()
        if len(word) <= _LONG:
            if len(self) >= _REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def forget(self) -> None:
        self.earlier = {}
        self.clear()


_words = lru_cache(maxsize=2)(_Words)


def encode_text(text: str | None, path: str) -> np.ndarray:
    """The token ids of a text by a rank file; null counts as empty."""
    return np.frombuffer(b"".join(map(_words(path).__getitem__, split_words(text or ""))), dtype="<u4")


def forget(path: str) -> None:
    """Free the words that this process remembers."""
    _words(path).forget()


def decode_ids(ids: np.ndarray, path: str) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(_words(path).pieces.__getitem__, ids.tolist()))


def encode(path: str):
    """A column function from text to its token ids; null counts as empty."""
    @F.pandas_udf("array<int>")
    def token_ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(t, path).astype(np.int32) for t in texts.where(texts.notna(), None)], dtype=object)

    return token_ids


def decode(path: str):
    """A column function from token ids to their bytes; null ids give null."""
    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else decode_ids(np.asarray(x), path) for x in ids], dtype=object)

    return joined


def default_ranks() -> str:
    """The many-language rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def round_trip_digests(spark: SparkSession, path: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = ranks or default_ranks()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.where(texts.notna(), None):
            ids = encode_text(text, ranks)
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decode_ids(ids, ranks)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return spark.read.parquet(f"{path}/documents.parquet").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def with_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with the ids of its texts as ``token_ids``, in place of a column of that name."""
    ranks = ranks or default_ranks()
    own = [c for c in docs.columns if c != "token_ids"]
    docs = docs.select(*[docs[c] for c in own])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in slices(batches, own.index("text")):
                ids = [encode_text(t, ranks) for t in batch.column(own.index("text")).to_pylist()]
                flat = np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")
                tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=[*own, "token_ids"])
        finally:
            forget(ranks)  # later tasks in this process have other work

    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))

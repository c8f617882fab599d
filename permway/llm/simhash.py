"""SimHash near-duplicates, found through Golay-code keys.

A fingerprint has 64 bits, cut into segments of 23, 23 and 18.  The binary
Golay code puts every 23-bit word within three bits of exactly one codeword.
Listing the codewords nearest to a segment and to its neighbours at one bit
gives one or six; two segments that differ in up to two bits always list one
in common.  Up to four differing bits spread over the segments in one of two
ways, and each has its keys:

* A segment is equal and another differs in at most two bits: the first
  segment as it is, with each codeword listed for the second.
* Every segment differs, so two of them in one bit each and the third in one
  or two: a codeword of each.  One flipped bit changes a segment's parity, so
  of two such fingerprints one lists codewords for the first segment and only
  the nearest for the second, and the other does the reverse.

Fingerprints sharing a key meet in one task and their bits are compared, which
loses no link.  Keys carry 30 to 36 bits, so chance matches stay rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permway.llm.components import components, stored

SEED = 42
MAX_BITS = 4
#: Most fingerprints of a key that are compared side by side.
GATHERED = 1_000
#: Generator polynomial of the binary Golay code.
_GOLAY = 0b101011100011


def _hashes(text: str | None, size: int) -> list[int]:
    """Hashes of a text's word shingles, or of all its words if they are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return []
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    return [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[min(size, len(words)) - 1:].tolist())]


def fingerprint(size: int = 4):
    """A column function from text to its SimHash as a long.

    Words are separated by ASCII white space and A-Z are lower-cased.  A bit is
    set if more than half of the shingles' hashes set it.  Texts without words,
    null ones too, have fingerprint 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
        out = np.zeros(len(texts), dtype=np.uint64)
        for i, text in enumerate(texts.where(texts.notna(), None)):
            if h := _hashes(text, size):
                columns = np.array(h, dtype=">u8").view(np.uint8).reshape(-1, 8)
                ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ bits for k in range(8)])
                out[i] = np.packbits(2 * ones > len(h)).view(">u8")[0]
        return pd.Series(out.view(np.int64))

    return simhash


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every 12-bit head by the generator, and the error that each remainder stands for."""
    def rest(word: int) -> int:
        for i in range(22, 10, -1):
            if word >> i & 1:
                word ^= _GOLAY << (i - 11)
        return word

    errors = np.zeros(2048, dtype=np.int64)
    for n in range(4):
        for bits in combinations(range(23), n):
            error = sum(1 << b for b in bits)
            errors[rest(error)] = error
    return np.array([rest(i << 11) for i in range(4096)]), errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword within three bits of each 23-bit word."""
    rest, errors = _tables()
    return (words ^ errors[rest[words >> 11] ^ (words & 2047)]) >> 11


def near_codewords(words: np.ndarray) -> np.ndarray:
    """The indices nearest to each word and its neighbours at one bit: one or six, filled up to six by repeats."""
    found = np.sort(np.stack([nearest_codeword(words ^ e) for e in (0, *(1 << i for i in range(23)))], axis=1), axis=1)
    new = np.ones(found.shape, dtype=bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    out = np.repeat(found[:, :1], 6, axis=1)
    out[np.nonzero(new)[0], (np.cumsum(new, axis=1) - 1)[new]] = found[new]
    return out


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """One row of keys (with repeats) per fingerprint; any two within four bits share one."""
    prints = prints.view(np.uint64)
    parts = [(prints >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in ((41, 23), (18, 23), (0, 18))]
    lone, near = [nearest_codeword(p) for p in parts], [near_codewords(p) for p in parts]
    keys = [parts[i][:, None] << 12 | near[j] | (3 * i + j) << 40 for i in range(3) for j in range(3) if i != j]
    for i, j, k in ((0, 1, 2), (0, 2, 1), (1, 2, 0)):
        odd = np.bitwise_count(parts[i])[:, None] % 2 == 1
        pair = np.where(odd, near[i] << 12 | lone[j][:, None], lone[i][:, None] << 12 | near[j])
        keys.append((pair[:, :, None] << 12 | near[k][:, None, :]).reshape(len(prints), -1) | (9 + k) << 40)
    return np.concatenate(keys, axis=1)


def _merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking the nodes ``a`` to ``b``; a node's label is the smallest node of its group."""
    while (apart := labels[a] != labels[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while ((further := labels[labels]) != labels).any():
            labels = further
    return labels


def _compared(gathered: int):
    """A function over rows (key, fp) sorted by key: links (a, b) that join what is near under a key.

    A batch gives each fingerprint one link at most, however many are near it.
    Fingerprints of a key with more than ``gathered`` come with a null ``b``.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), dtype=np.int64)
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, 0] - 1))
            sizes = np.diff(starts, append=rows.shape[1])
            crowded = rows[1, np.repeat(sizes > gathered, sizes)]
            if batch is not None:  # the last key may go on; of a crowded one enough stays to tell
                held = rows[:, starts[-1]:][:, :gathered + 1]
                rows, starts, sizes = rows[:, :starts[-1]], starts[:-1], sizes[:-1]
            shared = np.repeat((sizes > 1) & (sizes <= gathered), sizes)
            after = (np.repeat(starts + sizes, sizes) - np.arange(rows.shape[1]))[shared]  # rows left under the key, itself included
            prints, nodes = np.unique(rows[1, shared], return_inverse=True)
            labels, at, step = np.arange(len(prints)), np.arange(len(nodes)), 1
            while len(at := at[after[at] > step]):
                a, b = nodes[at], nodes[at + step]
                near = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= MAX_BITS
                labels, step = _merged(labels, a[near], b[near]), step + 1
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([prints[linked], crowded])),
                                              pa.concat_arrays([pa.array(prints[labels[linked]]), pa.nulls(len(crowded), pa.int64())])], names=["a", "b"])

    return links


def _midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(fp, mid) for all words at most half of ``MAX_BITS`` bits away from each fingerprint."""
    flips = np.array([sum(1 << b for b in bits) for n in range(MAX_BITS // 2 + 1) for bits in combinations(range(64), n)], dtype=np.uint64).view(np.int64)
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for part in np.split(prints, range(100, len(prints), 100)):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part, len(flips))), pa.array((part[:, None] ^ flips).ravel())], names=["fp", "mid"])


def near_groups(prints: DataFrame, gathered: int = GATHERED) -> DataFrame:
    """(fp, group) for all fingerprints (column ``fp``, distinct) that others are at most ``MAX_BITS`` bits away from.

    Fingerprints that share a key are compared side by side, which gives links
    in proportion to their number, not to that of near pairs.  Those of a key
    with more than ``gathered`` are not compared: two words are within four
    bits if and only if some word is within two bits of both, so they meet
    under these words, of which each has 2,081.
    """
    @F.pandas_udf("array<long>")
    def keys(fp: pd.Series) -> pd.Series:
        return pd.Series(list(golay_keys(fp.to_numpy(dtype=np.int64))))

    keyed = prints.select(F.explode(F.array_distinct(keys("fp"))).alias("key"), "fp")
    found = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compared(gathered), "a long, b long"), "near-links")
    crowded = found.where("b is null").select(F.col("a").alias("fp")).distinct()
    met = crowded.mapInArrow(_midpoints, "fp long, mid long").select(F.col("fp").alias("a"), F.min("fp").over(Window.partitionBy("mid")).alias("b"))
    links = stored(found.where("b is not null").union(met.where("a != b")).distinct(), "all-links")
    # one link of each fingerprint merges most of them; of the others only those between different groups count
    first = links.groupBy("a").agg(F.min("b").alias("b"))
    merged = components(first)
    a, b = (merged.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab")
    others = links.join(a, "a").join(b, "b", "left").select("group_a", F.coalesce("group_b", "b").alias("group_b")).where("group_a != group_b").distinct()
    return components(first.union(others)).toDF("fp", "group")


def near_duplicates(docs: DataFrame, size: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    Equal fingerprints are one node, so copies never meet in pairs.  A
    component is named by its smallest doc_id.
    """
    prints = stored(docs.select("doc_id", fingerprint(size)("text").alias("fp")), "simhash")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "prints")
    nodes = nodes.join(near_groups(nodes.select("fp")), "fp", "left").select("fp", "first", F.coalesce("group", "fp").alias("group"))
    named = nodes.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(nodes.join(named, "group").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without a doc_id go.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)

"""Benchmark decontamination by verbatim words and question templates.

Windows of eight lower-cased words are hashed and joined between documents
and benchmark items; a shorter item is one window.  For questions asked again
with other values, windows are also joined as templates, in which numbers,
names and units are typed placeholders.  Where values differ, they must
correspond: one value of the item always to the same one in the document.
Verbatim windows count in any case.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
UNITS = frozenset("""mm cm m km in ft yd mi mile miles meter meters metre metres kilometer kilometers g kg mg lb lbs oz gram grams
pound pounds ton tons ml l liter liters litre litres s sec second seconds min minute minutes h hr hour hours day days week weeks
month months year years percent dollar dollars cent cents euro euros degree degrees mph kmh w kw v hz""".split())
NUMBERS = frozenset("""one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split())

_TOKEN = re.compile(r"\w+|[.!?:;\n]")
_PLAIN, _CAPITAL, _NUMBER, _UNIT = range(4)
_FILTER_BITS = 24
_HEAD = np.uint64(64 - _FILTER_BITS)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "row long, at int, hash long, slots array<string>"


class _Codes(dict):
    """Token to hash, with its kind in the two lowest bits; 0 for the end of a sentence."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        low = token.lower()
        kind = (_NUMBER if token[0].isdigit() or low in NUMBERS else _UNIT if low in UNITS
                else _CAPITAL if token[0].isupper() and not token[1:].isupper() else _PLAIN)
        self[token] = code = 0 if token in ".!?:;\n" else xxhash.xxh64_intdigest(low) & ~3 | kind
        return code


_codes = _Codes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h ^ h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


def _windows(text: str | None, lengths: list[int]):
    """All windows of one text, for each length that fits: (length, verbatim hashes, templates, whether templates may match, words).

    Templates are (hashes, placeholders, first word that may be one).  In the
    second of them the first word is never a name, as it may open a sentence
    after text without punctuation.  Windows without placeholders, and those
    with more placeholders than words, hash to 0 there.
    """
    tokens = _TOKEN.findall(text or "")
    codes = np.fromiter(map(_codes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    word = codes != 0
    opening = np.append(True, ~word[:-1])[word] if len(tokens) else word
    codes = codes[word]
    kind = (codes & np.uint64(3)).astype(int)
    number = kind == _NUMBER
    slot = np.select([number, (kind == _CAPITAL) & ~opening, (kind == _UNIT) & np.append(False, number[:-1])[:len(kind)]], [1, 2, 3], 0)
    plain = codes & ~np.uint64(3)
    codes = np.where(slot > 0, slot.astype(np.uint64), plain)
    both = np.stack([plain, codes])
    filled = np.append(0, np.cumsum(slot > 0))
    for n in lengths:
        size = len(codes) - n + 1
        if size > 0:
            hashes = both[:, :size]
            for i in range(1, n):
                hashes = hashes * _STEP + both[:, i:size + i]
            exact, h = hashes
            name = slot[:size] == 2
            opened = h + (plain[:size] - codes[:size]) * np.uint64(pow(int(_STEP), n - 1, 1 << 64))
            slots = filled[n:] - filled[:-n]
            fits = 2 * slots <= n
            templates = [(np.where(fits & (slots > 0), _mixed(h), 0), slot > 0, 0),
                         (np.where(name & (2 * (slots - 1) <= n) & (slots > 1), _mixed(opened), 0), slot > 0, 1)]
            yield n, _mixed(exact), templates, fits, (tokens, word)


def _rows(row, n, hashes, at, words, slot=None, first=0):
    """Output rows for the windows of one text that start at the given words, with the values in their placeholders, if any."""
    if not len(at):
        return []
    tokens, word = words
    words = [tokens[i] for i in np.flatnonzero(word)] if slot is not None else []
    return [(row, int(i), int(hashes[i].astype(np.int64)),
             None if slot is None else [words[k].lower() for k in range(i + first, i + n) if slot[k]]) for i in at]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, at, hash, slots, words, windows) for every item (item_id, text) with a word.

    Items shorter than a window are one window; ``windows`` counts an item's
    own.  Windows with more placeholders than words count only if an item has
    no others.  ``slots`` is null for verbatim windows.
    """
    def cut(batches):
        for b in batches:
            rows = []
            for item, text in zip(b["item_id"], b["text"].where(b["text"].notna(), None)):
                size = len([t for t in _TOKEN.findall(text or "") if _codes[t]])
                for n, exact, templates, fits, words in _windows(text, [min(size, WINDOW)] if size else []):
                    at = np.flatnonzero(fits if fits.any() else ~fits)
                    hashes, slot, _ = templates[0]
                    found = _rows(item, n, exact, at, words) + _rows(item, n, hashes, np.flatnonzero(hashes), words, slot)
                    rows += [(*r, n, len(at)) for r in found]
            yield pd.DataFrame(rows, columns=["item_id", "at", "hash", "slots", "words", "windows"])

    return benchmark.select("item_id", "text").where("item_id is not null").mapInPandas(
        cut, "item_id long, at int, hash long, slots array<string>, words int, windows int")


def leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Benchmark items found in documents (doc_id, text): doc_id, item_id, share, reworded.

    ``share`` of an item's windows lie in the document, at least ``min_share``,
    verbatim or with values that correspond; ``reworded`` tells that some
    values differ.
    """
    items = item_windows(benchmark).persist()
    lengths = sorted(r[0] for r in items.select("words").distinct().collect())
    # a fixed two megabytes of bits, however large the benchmark: most windows of documents end here
    heads = items.select(F.shiftrightunsigned("hash", 64 - _FILTER_BITS).alias("head")).distinct().toPandas()["head"]
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    known[heads.to_numpy(dtype=np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(known))

    def find(batches):
        known = np.unpackbits(shared.value).astype(bool)
        for b in batches:
            rows = []
            for doc, text in zip(b["doc_id"], b["text"]):
                for n, exact, templates, _, words in _windows(text, lengths):
                    rows += _rows(doc, n, exact, np.flatnonzero(known[exact >> _HEAD]), words)
                    for hashes, slot, first in templates:
                        rows += _rows(doc, n, hashes, np.flatnonzero(known[hashes >> _HEAD] & (hashes != 0)), words, slot, first)
            yield pd.DataFrame(rows, columns=["row", "at", "hash", "slots"])
        _codes.clear()  # later tasks in this process have other work

    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = texts.mapInPandas(find, _FOUND).select(F.col("row").alias("doc_id"), F.col("at").alias("there"), "hash", F.col("slots").alias("theirs"))
    other = F.col("slots").isNotNull()
    runs = (found.join(items, "hash").where("slots is null or slots != theirs")
            .groupBy("doc_id", "item_id", "windows", (F.col("there") - F.col("at")).alias("shift"))
            .agg(F.collect_set(F.when(~other, F.col("at"))).alias("same"), F.collect_set(F.when(other, F.col("at"))).alias("other"),
                 F.array_distinct(F.flatten(F.collect_set(F.when(other, F.arrays_zip("slots", "theirs"))))).alias("pairs"))
            .withColumn("at", F.when(F.size("pairs") == F.size(F.array_distinct("pairs.slots")), F.array_union("same", "other")).otherwise(F.col("same")))
            .where(F.size("at") > 0))
    return (runs.groupBy("doc_id", "item_id", "windows")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"), F.bool_or(F.size("other") > 0).alias("reworded"))
            .select("doc_id", "item_id", (F.col("found") / F.col("windows")).alias("share"), "reworded").where(F.col("share") >= min_share))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return leaks(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)

"""Document fingerprints by consistent weighted sampling, with built-in functions only.

A text is a bag of words; a word weighs its number of occurrences times the
square of its length, as long words tell more than short ones.  For each of
64 positions every occurrence of every word draws an arrival time, the sooner
the longer the word, that depends on nothing but the word, the position and
how many times the word came before.  The first arrival remains.  Two texts
keep the same one as often as their weights overlap, so the share of equal
positions estimates the generalised Jaccard similarity (sum of smaller weights
over sum of larger ones), also where few words carry most of the weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = 64
_LOW = (1 << 32) - 1


def _arrival(draw: Column, size: Column) -> Column:
    """Exponential arrival time, at the rate of the word's squared length, for a draw among all longs; null without a word."""
    uniform = (F.shiftright(draw, 12) + F.lit(2.0 ** 51 + 0.5)) / F.lit(2.0 ** 52)
    return F.when(size > 0, -F.log1p(-uniform) / (size * size))


def samples(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``samples``, a sorted array with one long per position, for every distinct key.

    Rows with equal keys count as one text.  Texts without words, null ones
    too, have no samples.  If the rows already lie together by some of the
    keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode_outer(F.split(F.lower(text), r"[\s\p{Punct}]+")).alias("_word"))
    hashed = words.select(*keys, F.xxhash64("_word").alias("_word"), F.length("_word").alias("_size"))
    counted = hashed.groupBy(*keys, "_word", "_size").agg(F.count(F.lit(1)).alias("_n"))
    each = (counted.select(*keys, "_word", "_size", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_nth"))
            .select(*keys, "_size", F.xxhash64("_word", "_nth").alias("_one")))
    # among words of one length the lowest draw arrives first, so only those few need a logarithm
    names = [f"_{i}" for i in range(POSITIONS)]
    lowest = each.groupBy(*keys, "_size").agg(*[F.min(F.xxhash64("_one", F.lit(i))).alias(n) for i, n in enumerate(names)])
    first = lowest.groupBy(*keys).agg(*[F.min(_arrival(F.col(n), F.col("_size"))).alias(n) for n in names])
    kept = F.array(*[F.lit(i << 32).bitwiseOR(F.xxhash64(n).bitwiseAND(F.lit(_LOW))) for i, n in enumerate(names)])
    return first.select(*keys, F.when(F.col(names[0]).isNotNull(), kept).otherwise(F.array().cast("array<bigint>")).alias("samples"))


def fingerprint(samples: Column) -> Column:
    """Samples as text: two hexadecimal digits for each position and eight for what it holds."""
    return F.array_join(F.transform(samples, lambda x: F.lower(F.lpad(F.hex(x), 10, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal positions; 1 for two texts without words, 0 if only one has any."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / POSITIONS)

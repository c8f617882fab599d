"""Token totals kept up to date by signed changes.

A batch of changes holds inserted rows with sign 1, deleted rows with sign -1
and revised ones as both.  Summed by source, language and tokenizer version,
each batch is one small table of differences; the totals are the sum of all
committed batches.  A batch is committed by writing its own folder, which
either exists as a whole or not at all, so that committing it again changes
nothing.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def _encoding(path: str):
    import base64

    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(path: str):
    """A column function from text to its number of tokens by a rank file; null counts as empty."""
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encoding = _encoding(path)
        return pd.Series([len(encoding.encode_ordinary(t or "")) for t in texts.where(texts.notna(), None)], dtype="int64")

    return tokens


def changes(rows: DataFrame, sign: int, ranks: str) -> DataFrame:
    """Rows (source, lang, text) that come (sign 1) or go (-1), as countable changes by one tokenizer version."""
    return rows.select("source", "lang", F.lit(os.path.splitext(os.path.basename(ranks))[0]).alias("tokenizer"),
                       F.lit(sign).alias("sign"), token_count(ranks)("text").alias("n_tokens"))


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def commit(store: str, batch: str, batch_changes: DataFrame) -> bool:
    """Add a batch to the totals in ``store``; False if it was committed before.

    An unfinished attempt leaves no ``_SUCCESS`` mark and is replaced.
    """
    folder = f"{store}/batch={batch}"
    if _exists(batch_changes.sparkSession, f"{folder}/_SUCCESS"):
        return False
    (batch_changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
     .write.mode("overwrite").parquet(folder))
    return True


def totals(spark: SparkSession, store: str, batches: list[str]) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version after the given batches.

    Groups whose documents have all gone are left out; a null source or
    language is a group of its own.
    """
    return (spark.read.parquet(*[f"{store}/batch={b}" for b in batches]).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0"))

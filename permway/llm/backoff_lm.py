"""Language-model scores with stupid backoff over pairs of tokens.

Pairs of neighbouring tokens are counted over the whole corpus.  A token
scores how often it follows the one before; where that pair occurs nowhere
else, 0.4 times how common the token is.  An occurrence is never evidence for
itself: one is taken off every count.

The tokenizer's vocabulary bounds the counts of single tokens, which are
broadcast, together with those of a fixed number of the most frequent pairs.
All other pairs of a document are joined with the count table by hash.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.llm.components import stored
from permway.llm.token_counts import _encoding

BACKOFF = 0.4
_PIECE = 4_000_000


def _pairs(ids: bytes, start: int) -> np.ndarray:
    """Each token with the one before it, ``start`` before the first, as one number."""
    now = np.frombuffer(ids, dtype=np.uint16).astype(np.int64)
    return np.append(start, now[:-1])[:len(now)] << 16 | now


def pair_counts(tokens: DataFrame, start: int) -> DataFrame:
    """(pair, n) over all rows of ``tokens`` (ids)."""
    def count(batches):
        held, size = [], 0
        for b in batches:
            for ids in b["ids"]:
                held.append(_pairs(ids, start))
                size += len(held[-1])
                if size > _PIECE:
                    yield pd.DataFrame(dict(zip(("pair", "n"), np.unique(np.concatenate(held), return_counts=True))))
                    held, size = [], 0
        if size:
            yield pd.DataFrame(dict(zip(("pair", "n"), np.unique(np.concatenate(held), return_counts=True))))

    return tokens.select("ids").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, ranks: str, frequent: int = 1 << 20) -> DataFrame:
    """(doc_id, n_tokens, log_score, perplexity) for every row of ``docs`` (doc_id, text).

    ``log_score`` sums the natural logarithms over a document.  Texts without
    tokens, null ones too, score 0 and have no perplexity.  Rows that repeat a
    doc_id, or have none, are scored one by one.
    """
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks)
        return pd.Series([np.array(encoding.encode_ordinary(t or ""), dtype=np.uint16).tobytes() for t in texts.where(texts.notna(), None)], dtype=object)

    start = _encoding(ranks).n_vocab  # an id that no token has
    tokens = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), encoded("text").alias("ids")), "lm-tokens")
    table = stored(pair_counts(tokens, start), "pair-counts")

    single = [np.zeros(1 << 16) for _ in range(2)]
    for counts, token in zip(single, (F.shiftright("pair", 16), F.col("pair").bitwiseAND(F.lit(0xFFFF)))):
        rows = table.groupBy(token.alias("token")).agg(F.sum("n").alias("n")).toPandas()
        counts[rows["token"].to_numpy(dtype=int)] = rows["n"]
    top = table.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    total = max(single[1].sum() - 1, 1)
    context = -np.log(np.maximum(single[0] - 1, 1))
    alone = np.log(BACKOFF * np.where(single[1] > 1, single[1] - 1, BACKOFF) / total)
    shared = docs.sparkSession.sparkContext.broadcast((top["pair"].to_numpy(), top["n"].to_numpy(), context, alone))

    def known(batches):
        pairs, counts, context, alone = shared.value
        for b in batches:
            parts = []
            for doc, row, ids in zip(b["doc_id"], b["row"], b["ids"]):
                pair, m = np.unique(_pairs(ids, start), return_counts=True)
                before, now = context[pair >> 16], alone[pair & 0xFFFF]
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                hit = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
                n = counts[at[hit]]
                done = (m[hit] * np.where(n > 1, np.log(np.maximum(n - 1, 1)) + before[hit], now[hit])).sum()
                rest = ~hit
                parts.append(pd.DataFrame({"doc_id": doc, "row": row, "pair": np.append(-1 - row, pair[rest]), "m": np.append(len(ids) // 2, m[rest]),
                                           "seen": np.append(done, before[rest]), "unseen": np.append(0.0, now[rest])}))
            if parts:
                out = pd.concat(parts)
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    rows = tokens.mapInPandas(known, "doc_id long, row long, pair long, m long, seen double, unseen double")
    own = F.col("pair") < 0
    value = F.when(own, F.col("seen")).otherwise(F.col("m") * F.when(F.col("n") > 1, F.ln(F.col("n") - 1) + F.col("seen")).otherwise(F.col("unseen")))
    return (rows.join(table, "pair", "left").groupBy("doc_id", "row")
            .agg(F.sum(F.when(own, F.col("m"))).alias("n_tokens"), F.sum(value).alias("log_score"))
            .select("doc_id", "n_tokens", "log_score", F.when(F.col("n_tokens") > 0, F.exp(-F.col("log_score") / F.col("n_tokens"))).alias("perplexity")))


def document_scores(spark: SparkSession, path: str, ranks: str | None = None) -> DataFrame:
    """The score of every document under the model of the whole corpus."""
    return score(spark.read.parquet(f"{path}/documents.parquet"), ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

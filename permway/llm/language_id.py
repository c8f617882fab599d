"""Language identification: multinomial naive Bayes over hashed character trigrams.

Letters are lower-cased and everything else becomes a single space, so
digits, punctuation and layout carry no weight.  Trigrams are hashed into a
fixed number of buckets; their smoothed log-probabilities per language form
a small matrix that is broadcast, and texts are scored in numpy batches.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Neighbouring trigrams repeat each other's evidence: a text of any length weighs as this many at most.
EVIDENCE = 60.0
#: A text may fit its language worse than the labelled ones by this many of their standard deviations.
MARGIN = 12.0
_SLICE = 500_000


@lru_cache(maxsize=1)
def _folding() -> tuple[np.ndarray, np.ndarray]:
    """Code point to its lower-case letter, marks as they are, anything else to a space; and which code points are letters."""
    table, letters = np.full(0x110000, 32, dtype=np.uint32), np.zeros(0x110000, dtype=bool)
    for cp in range(0x110000):
        kind = unicodedata.category(chr(cp))[0]
        if kind in "LM":
            table[cp] = ord(chr(cp).lower()[0]) if kind == "L" else cp
            letters[table[cp]] |= kind == "L"
    return table, letters


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in a row, where each text's start, and which texts have a letter."""
    table, letters = _folding()
    # a space on either side, so that words at the ends look like any other and every text has a trigram
    parts = [table[np.frombuffer(f"  {t}  ".encode("utf-32-le", "replace"), dtype=np.uint32)] for t in texts]
    sizes = np.array([len(p) for p in parts])
    chars = np.concatenate(parts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    space = chars == 32
    keep = np.ones(len(chars), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1]) | (owner[1:] != owner[:-1])
    lettered = np.bincount(owner[letters[chars]], minlength=len(texts)) > 0
    chars, owner = chars[keep].astype(np.uint64), owner[keep]
    h = chars.copy()
    for back in (1, 2):
        h[back:] += chars[:-back] * np.uint64((1_000_003, 998_244_353)[back - 1])
    h = (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    return h.astype(np.int64), np.searchsorted(owner, np.arange(len(texts))), lettered


def _slices(texts: list[str]):
    """Runs of texts with a bounded number of characters together (a longer text stands alone)."""
    run, size = [], 0
    for t in texts:
        if run and size + len(t) > _SLICE:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t)
    if run:
        yield run


def _chosen(examples: DataFrame, text: str, lang: str, docs_per_language: int) -> DataFrame | None:
    """About ``docs_per_language`` labelled texts (lang, text) per language, or None if there is none."""
    rows = examples.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    return rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))


def _counts(chosen: DataFrame | None) -> tuple[list[str], np.ndarray]:
    """Sorted languages and their smoothed counts per trigram bucket."""
    if chosen is None:
        return [], np.zeros((BUCKETS, 0))

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for name, group in b.groupby("lang"):
                for run in _slices(group["text"].tolist()):
                    total[name] = total.get(name, 0) + np.bincount(_trigrams(run)[0], minlength=BUCKETS)
        for name, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": n[at]})

    counts = (chosen.mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    table[counts["bucket"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, table


def _logs(table: np.ndarray) -> np.ndarray:
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def train(examples: DataFrame, text: str = "text", lang: str = "lang",
          docs_per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Learn the languages of the labelled examples.

    At most about ``docs_per_language`` texts per language are used, chosen
    by a hash of the text; rows with a null text or language teach nothing.
    Returns the sorted languages and one row of log-probabilities per
    trigram bucket; without any example there is no language.
    """
    langs, table = _counts(_chosen(examples, text, lang, docs_per_language))
    return langs, _logs(table)


def _reach(chosen: DataFrame, langs: list[str], table: np.ndarray) -> np.ndarray:
    """How well labelled texts fit their language: mean log-probability per trigram, and its deviation for a single one.

    Each text is judged by the counts of the others, as a new text would be.
    """
    shared = chosen.sparkSession.sparkContext.broadcast(table)

    def judge(batches):
        for b in batches:
            for name, group in b.groupby("lang"):
                counts = shared.value[:, langs.index(name)]
                total = counts.sum()
                for run in _slices(group["text"].tolist()):
                    grams, starts, lettered = _trigrams(run)
                    n = np.diff(np.append(starts, len(grams)))
                    _, which, own = np.unique(np.repeat(np.arange(len(run)), n) * BUCKETS + grams, return_inverse=True, return_counts=True)
                    fit = (np.add.reduceat(np.log(counts[grams] - own[which]), starts) / n - np.log(total - n))[lettered]
                    weight = np.minimum(n, EVIDENCE)[lettered]
                    yield pd.DataFrame({"lang": [name], "n": [float(len(fit))], "fit": [fit.sum()], "w": [weight.sum()],
                                        "wf": [(weight * fit).sum()], "wff": [(weight * fit * fit).sum()]})

    sums = (chosen.mapInPandas(judge, "lang string, n double, fit double, w double, wf double, wff double")
            .groupBy("lang").sum().toPandas().set_index("lang").reindex(langs))
    n, fit, w, wf, wff = sums.to_numpy(dtype=float).T
    n = np.maximum(n, 1)
    mean = fit / n
    return np.stack([mean, np.sqrt(np.maximum(wff - 2 * mean * wf + mean ** 2 * w, 0) / n)])


def predict(spark: SparkSession, model: tuple[list[str], np.ndarray], reach: np.ndarray | None = None):
    """A column function from text to struct<lang, score>.

    The score is the language's probability.  Null texts and texts without
    a letter are ``und`` with score 0, as is every text if nothing was learned.
    With ``reach``, so are texts that fit even their likeliest language far
    worse than its labelled texts do.
    """
    langs, table = model
    shared = spark.sparkContext.broadcast(table)
    names = np.array([*langs, UNDETERMINED], dtype=object)

    @F.pandas_udf("lang string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        best, score = [], []
        for run in _slices(texts.fillna("").tolist()):
            grams, starts, lettered = _trigrams(run)
            if not langs:
                lettered[:] = False
                best.append(np.zeros(len(run), dtype=int))
                score.append(np.zeros(len(run)))
            else:
                n = np.diff(np.append(starts, len(grams)))[:, None]
                mean = np.add.reduceat(shared.value[grams], starts, axis=0, dtype=np.float64) / n
                fit = mean * np.minimum(n, EVIDENCE)
                p = np.exp(fit - fit.max(axis=1, keepdims=True))
                best.append(p.argmax(axis=1))
                if reach is not None:
                    usual, spread = reach[:, best[-1]]
                    lettered &= (mean[np.arange(len(run)), best[-1]] - usual) * np.sqrt(np.minimum(n[:, 0], EVIDENCE)) >= -MARGIN * spread - 1e-6
                score.append(np.where(lettered, (p / p.sum(axis=1, keepdims=True)).max(axis=1), 0.0))
            best[-1] = np.where(lettered, best[-1], len(langs))
        return pd.DataFrame({"lang": names[np.concatenate(best)] if best else [], "score": np.concatenate(score) if score else []})

    return label


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row's key falls in the fold kept from training."""
    return F.crc32(key.cast("string")) % folds == fold


def predicted_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    out = held_out(F.col("doc_id"), 4, 2)
    label = predict(spark, train(docs.where(~out)))
    return (docs.select("doc_id", out.alias("held_out"), label("text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents written in one of the languages that the documents name.

    Texts without letters go, texts that fit their likeliest language far
    worse than its labelled texts do, and texts whose language is less certain
    than ``min_score``.  If no document names its language, all with letters stay.
    """
    chosen = _chosen(docs, "text", "lang", 5000)
    if chosen is None:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    langs, table = _counts(chosen)
    label = predict(docs.sparkSession, (langs, _logs(table)), _reach(chosen, langs, table))
    return docs.where(label(docs["text"])["score"] >= min_score)

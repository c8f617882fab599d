"""Toxicity scores from weak supervision.

Many weak voters look for single words (lexicon voters) and word beginnings
(pattern voters) that stand out in texts annotated as toxic.  A generative
label model estimates how often each voter fires on toxic and on clean
texts and how voters depend on each other, treating the annotators as one
more fallible voter.  Its posterior labels train a linear classifier over
the votes, which scores any text.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.llm.language_id import held_out

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 8)
#: Shares below this never count as certain, whatever the sample says.
_FLOOR = 1e-3


def _terms(text: str | None, sizes=STEMS) -> set[str]:
    """The words of a text, lower-cased; their beginnings with a dash, with two if several words share one."""
    words = set(WORD.findall((text or "").lower()))
    terms = set(words)
    for k in sizes:
        once = set()
        for w in words:
            if len(w) > k:
                stem = w[:k]
                terms.add(stem + "--" if stem in once else stem + "-")
                once.add(stem)
    return terms


def _votes(texts: list[str | None], place: dict[str, int]) -> np.ndarray:
    """One row per text, one column per voter: does its word or stem occur?"""
    sizes = sorted({len(t.rstrip("-")) for t in place if t[-1] == "-"})
    out = np.zeros((len(texts), len(place)), dtype=np.float32)
    for i, text in enumerate(texts):
        for t in _terms(text, sizes) & place.keys():
            out[i, place[t]] = 1
    return out


def find_voters(sample: DataFrame, most: int = 256) -> list[str]:
    """Terms that occur in toxic texts far more often than chance, strongest first.

    ``sample`` has text and toxic (0 or 1).  A term must beat the best result
    that chance would give among all terms tried.  Of a stem, its longer forms
    and its words only the strongest votes.
    """
    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"]):
                seen[toxic].update(_terms(text))
        terms = [*seen[1], *(seen[0].keys() - seen[1].keys())]
        for i in range(0, len(terms), 50_000):
            part = terms[i:i + 50_000]
            yield pd.DataFrame({"term": part, "toxic": [seen[1][t] for t in part], "clean": [seen[0][t] for t in part]})

    sizes = sample.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    bad, good = sizes["t"] or 0, (sizes["n"] or 0) - (sizes["t"] or 0)
    if not bad or not good:
        return []
    terms = (sample.mapInPandas(count, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t > 0"))
    gain = F.lit(0.0)
    for seen, rest, total in (("t", "c", bad), ("c", "t", good)):
        for part, of in ((F.col(seen), F.col("t") + F.col("c")), (total - F.col(seen), bad + good - F.col("t") - F.col("c"))):
            gain += F.when(part > 0, 2 * part * F.ln(part * (bad + good) / (of * total))).otherwise(0.0)
    scored = terms.where(F.col("t") * good > F.col("c") * bad).select("term", "t", "c", gain.alias("gain"))
    tried = terms.count()
    top = scored.where(F.col("gain") > 2 * np.log(max(tried, 2))).orderBy(F.desc("gain"), "term").limit(40 * most)
    chosen: list[str] = []
    for term in (r["term"] for r in top.collect()):
        stem, several = term.rstrip("-"), term.endswith("--")
        rivals = (c.rstrip("-") for c in chosen if c.endswith("--") == several)
        if len(chosen) < most and not any(stem.startswith(c) or c.startswith(stem) for c in rivals):
            chosen.append(term)
    return chosen


def independent(votes: np.ndarray) -> list[int]:
    """Voters to keep: those of which no stronger one (further left) fires on nine tenths of the same texts.

    Without this, the odd words of one text that was copied with small edits
    would outnumber all other voters.
    """
    together, kept = votes.T.astype(np.float32) @ votes, []
    for j in range(votes.shape[1]):
        if together[j, j] and not any(together[i, j] >= 0.9 * together[j, j] for i in kept):
            kept.append(j)
    return kept


def label_model(votes: np.ndarray, annotated: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, by expectation maximisation.

    Each voter has a firing rate on toxic and on clean texts, and abstains
    where it doesn't fire; annotators always vote.  Voters that still move
    together once the class is known share their weight.  The annotated share
    of toxic texts is the prior.
    """
    x = np.column_stack([votes, annotated]).astype(np.float64)
    p = np.clip(annotated.astype(np.float64), 0.05, 0.95)
    prior = np.log((annotated.sum() + 0.5) / (len(annotated) - annotated.sum() + 0.5))
    for _ in range(rounds):
        rate = [np.clip((q @ x + 0.5) / (q.sum() + 1), _FLOOR, 1 - _FLOOR) for q in (1 - p, p)]
        rest = x - (np.outer(p, rate[1]) + np.outer(1 - p, rate[0]))
        spread = rest / np.maximum(np.sqrt((rest ** 2).sum(axis=0)), 1e-9)
        weight = 1 / np.maximum(((spread.T @ spread) ** 2).sum(axis=1), 1)
        odds = (x @ (weight * np.log(rate[1] / rate[0])) + prior
                + (1 - x[:, -1]) * weight[-1] * np.log((1 - rate[1][-1]) / (1 - rate[0][-1])))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        p = np.clip(p, 1e-6, 1 - 1e-6)
    return p


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, bias last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w, hold = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    hold[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(hold + 1e-9), x.T @ (y - p) - hold * w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def _features(votes: np.ndarray) -> np.ndarray:
    """The votes, and whether there is any: one voter's weight shouldn't have to carry that."""
    return np.column_stack([votes, votes.max(axis=1, initial=0)])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Fit the voters and the classifier on at most ``max_rows`` annotated texts.

    ``labels`` has doc_id and toxic; null annotations teach nothing.  If the
    sample has no voter or only one class, the score is the toxic share.
    """
    marks = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    place = {t: i for i, t in enumerate(find_voters(sample))}

    def vote(batches):
        for b in batches:
            v = _votes(b["text"].tolist(), place).astype(bool)
            yield pd.DataFrame({"votes": [r.tobytes() for r in np.packbits(v, axis=1)], "toxic": b["toxic"]})

    rows = sample.mapInPandas(vote, "votes binary, toxic int").toPandas()
    toxic = rows["toxic"].to_numpy(dtype=np.float64)
    if not place:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
        return [], np.array([0.0, np.log(max(share, 1e-6) / max(1 - share, 1e-6))])
    width = -(-len(place) // 8)
    votes = np.unpackbits(np.frombuffer(b"".join(rows["votes"]), dtype=np.uint8).reshape(-1, width), axis=1)[:, :len(place)]
    kept = independent(votes)
    votes = votes[:, kept]
    return [list(place)[i] for i in kept], _logistic(_features(votes), label_model(votes, toxic))


def score(spark: SparkSession, model: tuple[list[str], np.ndarray]):
    """A column function from text to its toxicity between 0 and 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(({t: i for i, t in enumerate(model[0])}, model[1]))

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        place, w = shared.value
        return pd.Series(1 / (1 + np.exp(-np.clip(_features(_votes(texts.where(texts.notna(), None).tolist(), place)) @ w[:-1] + w[-1], -30, 30))))

    return toxicity


def toxicity_scores(spark: SparkSession, path: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the annotated ones."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    out = held_out(F.col("doc_id"), 3, 1)
    toxicity = score(spark, train(docs, labels.where(~out)))
    return (docs.select("doc_id", out.alias("held_out"), toxicity("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_civil(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose toxicity stays below the threshold."""
    toxicity = score(docs.sparkSession, train(docs, labels))
    return docs.where(toxicity(docs["text"]) < threshold)

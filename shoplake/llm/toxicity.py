"""Toxicity by weak supervision.

Words and word beginnings that go with toxic labels become voters.  A voter whose
word a text lacks abstains.  A generative label model estimates how much more often
each voter speaks in toxic texts, by expectation maximisation, and shares the weight
of voters that speak together.  Its posterior is the target of a linear classifier
over a wider vocabulary, which then scores every whole text.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

BEGINNINGS = (4, 5, 6)
FOLDS = 5
_LETTERS = re.compile(r"[^\W\d_]{2,}")


def bases_of(word: str) -> list[str]:
    """What a word is counted under: itself, and its beginnings (marked by a hyphen)."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def terms_from(bases: Counter) -> set[str]:
    """The features of a text: each base, and again if two or three distinct words share it."""
    return {base if k == 1 else f"{base}{k}" for base, n in bases.items() for k in range(1, min(n, 3) + 1)}


def text_terms(text: str | None) -> set[str]:
    return terms_from(Counter(b for w in set(_LETTERS.findall((text or "").lower())) for b in bases_of(w)))


def fold(doc_id: str = "doc_id"):
    """The fold of a document; fold 0 is held out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS))


def votes_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior of the label of each row from ``votes`` (rows x voters, 1 or abstain).

    Labels only start the estimation.  A voter's share of the evidence falls with its
    correlation to others within texts taken to be toxic, so that near-copies of one
    voter do not count as independent witnesses.
    """
    posterior = np.clip(labels.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        speaks = (posterior @ votes + 0.5) / (toxic + 1)
        errs = ((1 - posterior) @ votes + 0.5) / (clean + 1)
        centred = (votes - speaks) * np.sqrt(posterior)[:, None]
        spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
        together = np.clip(centred.T @ centred / np.outer(spread, spread), 0, 1)
        share = 1 / (together ** 2).sum(0)
        silent = (votes.sum(1) == 0).astype(float)
        silence = np.log((posterior @ silent + 0.5) / (toxic + 1)) - np.log(((1 - posterior) @ silent + 0.5) / (clean + 1))
        evidence = votes @ (share * np.log(speaks / errs)) + silent * silence + np.log(toxic / clean)
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return posterior


def linear_fit(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by accelerated gradient descent."""
    n, w = len(x), np.zeros(x.shape[1] + 1)
    x = np.column_stack([x, np.ones(n)])
    step = 1 / (0.25 * np.linalg.norm(x, 2) ** 2 / n + penalty / n)
    ahead, before = w, w
    for k in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - target) / n + np.append(ahead[:-1], 0) * penalty / n
        w = ahead - step * slope
        ahead, before = w + k / (k + 3) * (w - before), w
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000, min_evidence: float = 14.0,
        voters: int = 200, vocabulary: int = 1_000) -> tuple[dict[str, float], float]:
    """Weights of terms and the intercept, from at most ``max_labelled`` labelled rows
    outside the held-out fold.  A term counts if a term without any bearing on the label
    would be so one-sided with a chance under exp(-``min_evidence``).  Without rows of both labels every score is the share
    of toxic rows."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold() != 0))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def counted(batches):
        """Texts per term and label of a task's rows."""
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for row in batch.to_pylist():
                seen[int(row["toxic"])].update(text_terms(row["text"]))
        terms = list(seen[1])  # a term that no toxic text has cannot vote
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()), "toxic": pa.array([seen[1][t] for t in terms], pa.int64()),
            "clean": pa.array([seen[0][t] for t in terms], pa.int64())})

    sizes = {int(r["toxic"]): r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return {}, 10.0 if n1 else -10.0
    n, rate = F.col("toxic") + F.col("clean"), n1 / (n1 + n0)
    share = F.col("toxic") / n
    # Chernoff's bound on the chance that a term unrelated to the label has this share.
    evidence = n * (share * F.log(share / rate) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    ranked = (rows.mapInArrow(counted, "term string, toxic long, clean long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .withColumn("evidence", evidence).filter((share > 0.5) & (F.col("evidence") >= min_evidence))
              .orderBy(F.desc("evidence"), "term").limit(vocabulary).collect())
    if not ranked:
        return {}, float(np.log(n1 / n0))
    column = {r["term"]: i for i, r in enumerate(ranked)}

    def found(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "has": [
                sorted(column[t] for t in text_terms(text) if t in column) for text in batch["text"]]})

    table = (rows.mapInPandas(found, "doc_id long, toxic int, has array<int>")
             .toPandas().sort_values("doc_id", ignore_index=True))
    x = np.zeros((len(table), len(column)))
    for i, has in enumerate(table["has"]):
        x[i, np.asarray(has, int)] = 1
    posterior = votes_model(x[:, :voters], table["toxic"].to_numpy())
    weights, intercept = linear_fit(x, posterior)
    return dict(zip(column, weights.tolist())), intercept


def scorer(weights: dict[str, float], intercept: float):
    """A column function: the toxicity of a text from 0 to 1."""
    weighty = {t[:t.index("-") + 1] if "-" in t else t for t in weights}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[str, ...]] = {}
        sums = []
        for text in texts:
            bases: Counter = Counter()
            for w in set(_LETTERS.findall((text or "").lower())):
                found = known.get(w)
                if found is None:
                    found = known[w] = tuple(b for b in bases_of(w) if b in weighty)
                if found:
                    bases.update(found)
            sums.append(intercept + sum(weights.get(t, 0.0) for t in sorted(terms_from(bases))))
            if len(known) > 500_000:
                known.clear()
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return score.asNondeterministic()  # scored once, however often the score is used


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted.  Null and empty texts
    have the score of a text without any known term."""
    docs = documents(spark, corpus_dir).select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{corpus_dir}/labels.parquet"))
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), scorer(*model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))

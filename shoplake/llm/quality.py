"""Quality rules: per-text statistics, fixed limits and an isolation forest.

An isolation forest cuts the space of rule statistics by random splits; a document
that few splits separate from the others is unusual.  The forest is fitted to all texts
labelled good, and its threshold is set on them so that almost no good document is
rejected.  Then every document is measured and judged in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5
RATIOS = 8  # statistics that the forest splits on
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Per text, how many words lie in a 5-word window that the text has twice or more."""
    sizes = np.array([len(w) for w in words], np.int64)
    total = int(sizes.sum())
    if total < WINDOW:
        return np.zeros(len(words), np.int64)
    text = np.repeat(np.arange(len(words)), sizes)
    code = np.fromiter((hash(w) for t in words for w in t), np.int64, total).view(np.uint64)
    n = total - WINDOW + 1
    window = text[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(WINDOW):
        window = window + (code[k:k + n] ^ code[k:k + n] >> np.uint64(31)) * _MIX[k]
    inside = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    _, which, counts = np.unique(window[inside], return_inverse=True, return_counts=True)
    repeated = inside[counts[which] > 1]
    covered = np.zeros(total, bool)
    for k in range(WINDOW):
        covered[repeated + k] = True
    return np.bincount(text[covered], minlength=len(words))


def measure(texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
    """The rule statistics of texts, and the ratios of them that the forest splits on."""
    texts = [t or "" for t in texts]
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]  # ASCII white space only
    rows, ratios = [], []
    for t, w in zip(texts, words):
        chars = len(t) - sum(map(t.count, " \t\n\x0b\x0c\r"))
        lines = [x for x in t.split("\n") if x.strip(" \t\x0b\x0c\r")]
        symbols, repeated_lines = sum(map(t.count, SYMBOLS)), len(lines) - len(set(lines))
        rows.append((len(w), chars, symbols, repeated_lines))
        n, c = max(len(w), 1), max(chars, 1)
        upper = sum(x.isupper() for x in w)
        ratios.append((chars / n, symbols / c, repeated_lines / max(len(lines), 1), upper / n,
                       t.count("!") / n, len(set(w)) / n ** 0.75, len(lines) / n))
    stats = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines"], dtype=np.int64)
    stats["n_repeat_words"] = repeated_words(words)
    x = np.array(ratios, float).reshape(-1, 7)
    return stats, np.column_stack([x, stats["n_repeat_words"] / np.maximum(stats["n_words"], 1)])


@dataclass
class IsolationForest:
    """Trees over random splits, each on one statistic: its column, cuts and path lengths.

    As a tree splits one statistic only, its leaves are the intervals between its cuts.  Splits are drawn from a range
    three times as wide as the values at hand, so values far outside those seen are cut off at once.
    """

    trees: list[tuple[int, np.ndarray, np.ndarray]]
    usual: float

    @staticmethod
    def fit(rows: DataFrame, trees: int = 25, depth: int = 8, seed: int = 7) -> IsolationForest:
        """``trees`` trees per statistic, grown on all ``rows`` (x).

        All trees grow by one level at a time.  Tasks count the rows of each leaf and find their range, which is
        all that a split needs, so no task and no driver holds the rows.
        """
        rng = np.random.default_rng(seed)
        columns = np.repeat(np.arange(RATIOS), trees)
        cuts, levels = [np.empty(0) for _ in columns], [np.zeros(1, int) for _ in columns]
        for level in range(depth + 1):
            found = leaves(rows, columns, cuts)
            if level == depth:
                break
            for t, (n, low, high) in enumerate(found):
                split = np.flatnonzero((levels[t] == level) & (n > 1))
                around = np.maximum(high[split] - low[split], 1e-3)
                values = rng.uniform(low[split] - around, high[split] + around)
                levels[t][split] += 1
                edges = np.concatenate([[-np.inf], cuts[t], [np.inf]])
                inside = (values > edges[split]) & (values < edges[split + 1])
                at = split[inside]
                cuts[t], levels[t] = np.insert(cuts[t], at, values[inside]), np.insert(levels[t], at, levels[t][at])
        paths = [own + expected_path(n) for own, (n, _, _) in zip(levels, found)]
        return IsolationForest(list(zip(columns.tolist(), cuts, paths)), max(float(expected_path(found[0][0].sum())), 1.0))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1 in the statistic where a document stands most apart:
        higher, the fewer splits it takes to separate the document."""
        paths, trees = np.zeros(x.shape), np.zeros(x.shape[1])
        for column, cuts, path in self.trees:
            paths[:, column] += path[np.searchsorted(cuts, x[:, column], side="right")]
            trees[column] += 1
        return (2.0 ** (-paths / trees / self.usual)).max(axis=1)


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in random binary trees of ``n`` rows."""
    some = np.maximum(n, 2)
    return np.where(np.asarray(n) < 2, 0.0, 2 * (np.log(some - 1) + np.euler_gamma) - 2 * (some - 1) / some)


def matrix(x: pd.Series) -> np.ndarray:
    return np.array(x.tolist(), float).reshape(-1, RATIOS)


def leaves(rows: DataFrame, columns: np.ndarray, cuts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per tree, the number of ``rows`` in each interval between its cuts, and their smallest and largest value."""
    ends = np.cumsum([len(c) + 1 for c in cuts])

    def empty() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.zeros(ends[-1], np.int64), np.full(ends[-1], np.inf), np.full(ends[-1], -np.inf)

    def count(batches):
        n, low, high = empty()
        for batch in batches:
            x = np.sort(matrix(batch["x"]), axis=0)
            for column, cut, end in zip(columns, cuts, ends):
                edges = np.concatenate([[0], np.searchsorted(x[:, column], cut), [len(x)]])
                filled = np.flatnonzero(np.diff(edges))
                at = end - len(cut) - 1 + filled
                n[at] += np.diff(edges)[filled]
                low[at] = np.minimum(low[at], x[edges[filled], column])
                high[at] = np.maximum(high[at], x[edges[filled + 1] - 1, column])
        some = np.flatnonzero(n)
        yield pd.DataFrame({"leaf": some, "n": n[some], "low": low[some], "high": high[some]})

    found = (rows.select("x").mapInPandas(count, "leaf long, n long, low double, high double")
             .groupBy("leaf").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas())
    totals = empty()
    for total, name in zip(totals, ("n", "low", "high")):
        total[found["leaf"]] = found[name]
    return list(zip(*(np.split(total, ends[:-1]) for total in totals)))


def fit(docs: DataFrame, labels: DataFrame, good_lost: float = 0.002) -> tuple[IsolationForest, float]:
    """The forest and its threshold from all documents labelled good.

    Half of them grow the forest.  The other half sets the threshold: the lowest that rejects at most
    the share ``good_lost`` of them.  With hardly any good document nothing counts as unusual.
    Texts are measured before they meet their labels, so that no text is shuffled.
    """
    def ratios(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "x": list(measure(part["text"].tolist())[1])})

    measured = docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(ratios, "doc_id long, x array<double>")
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    good = stored(measured.join(good, "doc_id").select("x", (F.xxhash64("doc_id") % 2 == 0).alias("grows")), "good-documents")
    growing, others = good.filter("grows"), good.filter("NOT grows")
    n = others.count()
    if n < 2 or growing.count() < 2:
        return IsolationForest([], 1.0), float("inf")
    forest = IsolationForest.fit(growing)
    anomaly = F.pandas_udf(lambda x: pd.Series(forest.score(matrix(x))), "double")
    highest = others.select(anomaly("x").alias("anomaly")).orderBy(F.desc("anomaly"))
    return forest, highest.offset(int((n - 1) * good_lost)).first()[0]


def judge(forest: IsolationForest, threshold: float):
    """A column function: statistics and verdict of a text."""
    @F.pandas_udf(f"{STATISTICS}, base_failed boolean, anomaly double, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for i in range(0, len(texts), 500):
            stats, x = measure(texts.iloc[i:i + 500].tolist())
            stats["base_failed"] = (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])
            stats["anomaly"] = forest.score(x) if forest.trees else 0.0
            stats["kept"] = ~stats["base_failed"] & (stats["anomaly"] <= threshold)
            parts.append(stats)
        return pd.concat(parts, ignore_index=True)

    return verdict.asNondeterministic()  # so that a filter on the verdict does not run it again


def judged(docs: DataFrame, labels: DataFrame, column: str = "quality_verdict") -> DataFrame:
    """``docs`` with a struct of statistics, base_failed, anomaly and kept.

    Null and empty texts have no words and fail the base rules.
    """
    return docs.withColumn(column, judge(*fit(docs, labels))("text"))


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    return judged(documents(spark, corpus_dir).select("doc_id", "text"), labels).select("doc_id", "quality_verdict.*")

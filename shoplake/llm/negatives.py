"""Hard negatives: vectors of another label that score nearly as high as a positive.

Scores are inner products of whole numbers.  A vector is cut into segments, and each
segment's mean and deviation are kept.  The product of two vectors lies within the products
of their segments' means, plus or minus those of their deviations.  Bounds
from one segment, then from four and sixteen, leave out vectors that cannot be among the
results of any anchor; only the rest are scored in full, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .vectors import Best, in_blocks, matrices, usable

SEGMENTS = (1, 4, 16)
EXACT = 2 ** 53  # doubles hold all smaller whole numbers


class Summarised:
    """Vectors of whole numbers with the means and deviations of their segments."""

    def __init__(self, x: np.ndarray):
        self.x, self.levels = x, []
        for n in SEGMENTS:
            if n < x.shape[1]:
                starts = np.arange(n) * x.shape[1] // n
                size = np.diff(np.append(starts, x.shape[1]))
                real = x.astype(float)
                means = np.add.reduceat(real, starts, axis=1) / size
                away = np.add.reduceat((real - np.repeat(means, size, axis=1)) ** 2, starts, axis=1)
                self.levels.append((means * np.sqrt(size), np.sqrt(away)))

    def bounds(self, rows: np.ndarray, other: Summarised, columns: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest product that each pair can have."""
        (mean, away), (its_mean, its_away) = self.levels[level], other.levels[level]
        middle, reach = mean[rows] @ its_mean[columns].T, away[rows] @ its_away[columns].T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding of the sums above
        return middle - reach, middle + reach

    def products(self, rows: np.ndarray, other: Summarised, columns: np.ndarray) -> np.ndarray:
        x, y = self.x[rows], other.x[columns]
        fits = float(np.abs(x).max()) * float(np.abs(y).max()) * x.shape[1] < EXACT
        return (x.astype(float) @ y.astype(float).T).astype(np.int64) if fits else x @ y.T


class Wanted:
    """Queries of a block that have vectors of one length: each wants the ``k`` highest products with
    its anchor from ``low`` to ``high``, among vectors of its label or of all others."""

    def __init__(self, block: pa.Table, rows: np.ndarray, x: np.ndarray, k: int, same_label: bool):
        self.id, self.anchor, self.label, self.low, self.high = (
            block[c].to_numpy()[rows] for c in ("id", "anchor", "label", "low", "high"))
        _, first, self.vector = np.unique(self.anchor, return_index=True, return_inverse=True)
        self.vectors, self.best, self.same_label = Summarised(x[first]), Best(len(rows), k, np.int64), same_label

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: Summarised, rows: np.ndarray, part: np.ndarray) -> None:
        """Take in the vectors ``rows`` for the queries ``part``."""
        least = np.maximum(self.low[part], self.best.scores[part, -1])
        columns, at = np.unique(self.vector[part], return_inverse=True)
        lowest, highest = np.full(len(columns), np.inf), np.full(len(columns), -np.inf)
        np.minimum.at(lowest, at, least.astype(float))
        np.maximum.at(highest, at, self.high[part].astype(float))
        open_ = np.arange(len(columns))
        for level in range(len(vectors.levels)):
            low, high = vectors.bounds(rows, self.vectors, columns[open_], level)
            possible = (high >= lowest[open_]) & (low <= highest[open_])
            rows, open_ = rows[possible.any(axis=1)], open_[possible.any(axis=0)]
            if not len(rows) or not len(open_):
                return
        place = np.full(len(columns), -1)
        place[open_] = np.arange(len(open_))
        kept = np.flatnonzero(place[at] >= 0)
        part, least = part[kept], least[kept]
        scores = vectors.products(rows, self.vectors, columns[open_])[:, place[at[kept]]]
        fits = ((labels[rows, None] == self.label[part]) == self.same_label) & (ids[rows, None] != self.anchor[part])
        fits &= (scores >= least) & (scores <= self.high[part])
        k = self.best.k
        if len(rows) > k:  # all that the k highest of these rows leave out
            scores = np.where(fits, scores, self.best.lowest)
            fits &= scores >= np.partition(scores, -k, axis=0)[-k]
        row, query = np.nonzero(fits)
        self.best.add(part[query], scores[row, query], ids[rows[row]])


def searcher(block: pa.Table, k: int, same_label: bool, tile: int = 1024):
    """The mapInArrow function that finds the best of a task's vectors for each query of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {x.shape[1]: Wanted(block, rows, x, k, same_label) for rows, x in matrices(block, "vector")}
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            for rows, x in matrices(batch, "vector"):
                if x.shape[1] in wanted:
                    queries, vectors = wanted[x.shape[1]], Summarised(x)
                    for r in range(0, len(rows), tile):
                        for q in range(0, len(queries.id), tile):
                            queries.search(ids[rows], labels[rows], vectors, np.arange(r, min(r + tile, len(rows))),
                                           np.arange(q, min(q + tile, len(queries.id))))
        for queries in wanted.values():
            query, scores, found = queries.best.rows()
            yield pa.RecordBatch.from_arrays([pa.array(queries.id[query]), pa.array(found), pa.array(scores)],
                                             names=["query", "vec_id", "score"])

    return run


def highest(queries: DataFrame, vectors: DataFrame, k: int, same_label: bool, name: str) -> DataFrame:
    """(query, rank, vec_id, score) of the ``k`` highest products of each query, ties to the smaller vec_id."""
    found = in_blocks(queries, vectors, lambda block: searcher(block, k, same_label),
                      "query long, vec_id long, score long", name)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.select("query", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   scale: int = 256, least: int = 30, most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` are (vec_id, embedding, label), ``anchors`` the vec_ids to mine for.  Components
    are multiplied by ``scale`` and rounded down.  An anchor's positives are the vectors
    of its label with the highest products; the negatives of a positive are those of other labels
    with the highest products from ``least`` to ``most`` per cent of the positive's.  Ties go to the smaller
    vec_id, and an anchor is not its own positive.  Rows with a null vec_id or label, or a vector that is null,
    empty or has a null or non-finite component, take no part.  Vectors are compared with those of
    their own length.  Products are 64-bit numbers and wrap beyond them.  Of repeated vec_ids one
    is the anchor.  Anchors without a positive or without negatives give no rows.
    """
    x = F.col("embedding").cast("array<double>")
    rows = stored(vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(x)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale)).alias("vector")), "vectors")
    chosen = rows.join(anchors.select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    chosen = stored(chosen.select("id", F.col("id").alias("anchor"), "label", "vector",
                                  F.lit(-2 ** 63).cast("long").alias("low"), F.lit(2 ** 63 - 1).cast("long").alias("high")), "anchors")
    found = highest(chosen, rows, positives, True, "positives").select(
        F.col("query").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.monotonically_increasing_id().alias("id"))
    found = stored(found, "positives")
    # Whole numbers between the two shares of a positive's score; there are none below zero.
    def share(per_cent: int, more: int) -> str:
        return f"{per_cent} * (positive_score div 100) + ({per_cent} * (positive_score % 100) + {more}) div 100"

    ranges = found.filter("positive_score >= 0").join(chosen.select("anchor", "label", "vector"), "anchor").select(
        "id", "anchor", "label", "vector", F.expr(share(least, 99)).alias("low"), F.expr(share(most, 0)).alias("high"))
    hard = highest(stored(ranges, "ranges"), rows, negatives, False, "negatives")
    return hard.join(found, F.col("query") == F.col("id")).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

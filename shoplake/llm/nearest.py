"""Approximate nearest neighbours by counting collisions of projections.

Each task indexes its vectors in segments: every random line has the segment's projections
in sorted order.  A query opens a window around its own projection on each line.  Vectors
that stand in enough of the windows are scored exactly.  Windows widen step by step (the
same arrays serve every width) until the neighbours found are nearer than the
radius that the windows stand for.  From the second segment on, a task knows how near
a neighbour has to be and opens its windows at that radius at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import corpus_table, stored
from .vectors import Best, in_blocks, matrices, usable

LINES = 128
# Projections of two vectors at distance r differ by less than r with this chance.
CHANCE = math.erf(math.sqrt(0.5))
# Two deviations under the mean: a vector at the radius is missed once in 40 times, nearer ones less.
COLLISIONS = math.ceil(LINES * CHANCE - 2 * math.sqrt(LINES * CHANCE * (1 - CHANCE)))
FIRST_RADIUS, WIDER, DIAMETER = 0.25, 1.3, 2.0


def scaled(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, lengths) in double precision, each divided by a power of two so that squares
    neither overflow nor vanish; cosines keep every digit."""
    x = x.astype(float)
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])
    return x, np.sqrt((x * x).sum(axis=1))


def lines(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, LINES))


class Segment:
    """Vectors with their projections in sorted order."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, (self.x, self.lengths) = ids, scaled(x)
        places = (self.x / self.lengths[:, None]) @ lines(x.shape[1])
        self.order = np.argsort(places, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(places.T, self.order, axis=1)

    def edges(self, at: np.ndarray, side: str) -> np.ndarray:
        """Where values (query, line) stand in the sorted arrays."""
        return np.stack([np.searchsorted(s, a, side) for s, a in zip(self.sorted, at.T)], axis=1)

    def search(self, queries: Segment, part: np.ndarray, places: np.ndarray, best: Best) -> None:
        """Bring ``best`` up to date for the queries ``part``, whose projections are ``places``."""
        def limit(of: np.ndarray) -> np.ndarray:  # distance of the last neighbour so far
            worst = np.maximum(best.scores[of, -1], -1)
            return np.where(best.scores[of, -1] == best.lowest, np.inf, np.sqrt(np.maximum(2 - 2 * worst, 0)))

        counts = np.zeros((len(part), len(self.ids)), np.int64)
        low = self.edges(places, "left")
        high, open_ = low.copy(), np.arange(len(part))
        known = limit(part)
        radius = np.where(known < np.inf, np.maximum(known, 1e-6), FIRST_RADIUS)
        while len(open_):
            width = radius[open_, None]
            new_low, new_high = self.edges(places[open_] - width, "left"), self.edges(places[open_] + width, "right")
            for q, a, b in zip(open_.tolist(), new_low.tolist(), new_high.tolist()):
                added = [o[i:j] for o, i, j in zip(self.order, a, low[q])] + [o[i:j] for o, i, j in zip(self.order, high[q], b)]
                counts[q] += np.bincount(np.concatenate(added), minlength=len(self.ids))
                # Nothing lies beyond the diameter: there, every vector left is scored.
                hit = np.flatnonzero(counts[q] >= (COLLISIONS if radius[q] < DIAMETER else 0))
                counts[q, hit] = -10 ** 9
                hit = hit[self.ids[hit] != queries.ids[part[q]]]
                own = queries.x[part[q]]
                scores = (self.x[hit] * own).sum(axis=1) / (self.lengths[hit] * queries.lengths[part[q]])
                best.add(np.full(len(hit), part[q]), scores, self.ids[hit])
            low[open_], high[open_] = new_low, new_high
            open_ = open_[(limit(part[open_]) > radius[open_]) & (radius[open_] < DIAMETER)]
            radius[open_] *= WIDER


def searcher(block: pa.Table, k: int, together: int = 128):
    """The mapInArrow function that finds the ``k`` nearest of a task's vectors for each query."""
    ids = block["id"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = {x.shape[1]: Segment(ids[rows], x) for rows, x in matrices(block, "vector")}
        places = {d: (q.x / q.lengths[:, None]) @ lines(d) for d, q in queries.items()}
        best = {d: Best(len(q.ids), k) for d, q in queries.items()}
        for batch in batches:
            for rows, x in matrices(batch, "vector"):
                d = x.shape[1]
                if d in queries:
                    segment = Segment(batch["id"].to_numpy()[rows], x)
                    for at in range(0, len(queries[d].ids), together):
                        part = np.arange(at, min(at + together, len(queries[d].ids)))
                        segment.search(queries[d], part, places[d][part], best[d])
        for d, found in best.items():
            query, scores, near = found.rows()
            yield pa.RecordBatch.from_arrays([pa.array(queries[d].ids[query]), pa.array(near), pa.array(scores)],
                                             names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest cosine to
    each of ``queries``, both (vec_id, embedding).

    Nearest first, ties to the smaller vec_id; all, if there are fewer.  Rows with a query's own
    vec_id are not its neighbours.  Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, and neither does a null vec_id.  Vectors are compared
    with those of their own length.  Scores are exact; a neighbour may be missing.
    """
    x = F.col("embedding").cast("array<double>")

    def valid(df: DataFrame) -> DataFrame:
        return df.filter(F.col("vec_id").isNotNull() & usable(x) & F.exists(x, lambda v: v != 0)).select(
            F.col("vec_id").cast("long").alias("id"), x.alias("vector"))

    found = in_blocks(stored(valid(queries).dropDuplicates(["id"]), "queries"), valid(vectors),
                      lambda block: searcher(block, k), "query_id long, vec_id long, score double", "neighbours")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def corpus_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = corpus_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))

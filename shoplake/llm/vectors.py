"""Reading embedding tables, and comparing a set of queries with every vector in bounded parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrices(batch: pa.RecordBatch | pa.Table, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) of the vectors of each length; only vectors of one length are compared."""
    vectors = batch[column].combine_chunks() if isinstance(batch, pa.Table) else batch[column]
    flat, offsets = vectors.flatten().to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[(offsets[rows] - offsets[0])[:, None] + np.arange(size)]


def in_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table], Callable], schema: str,
              name: str, block: int = 20_000) -> DataFrame:
    """What ``search`` finds for all ``queries`` in all ``rows``.

    Queries are sent to the tasks in blocks of about ``block``, whatever their number; each
    block is one pass over the rows, and its result is stored before the next one is read.
    ``search`` makes the mapInArrow function of a block.  ``queries`` need a column id and
    should be a stored table.
    """
    parts = -(-queries.count() // block)
    found = rows.sparkSession.createDataFrame([], schema)
    for k in range(parts):
        one = queries.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == k).toArrow()
        found = found.unionAll(stored(rows.mapInArrow(search(one), schema), f"{name}-{k}"))
    return found


class Best:
    """The ``k`` highest scores of each of ``n`` queries, ties to the smaller id."""

    def __init__(self, n: int, k: int, dtype: type = float):
        self.k, self.lowest = k, -np.inf if dtype is float else np.iinfo(dtype).min
        self.scores = np.full((n, k), self.lowest, dtype)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates; one of a query may be named only once."""
        if not len(query):
            return
        those = np.unique(query)
        query = np.concatenate([np.repeat(those, self.k), query])
        scores = np.concatenate([self.scores[those].ravel(), scores])
        ids = np.concatenate([self.ids[those].ravel(), ids])
        order = np.lexsort((ids, -scores if scores.dtype.kind == "f" else ~scores, query))
        query, scores, ids = query[order], scores[order], ids[order]
        starts = np.searchsorted(query, those)
        take = starts[:, None] + np.arange(self.k)
        self.scores[those], self.ids[those] = scores[take], ids[take]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, score, id) of all that were found."""
        query, place = np.nonzero(self.scores > self.lowest)
        return query, self.scores[query, place], self.ids[query, place]

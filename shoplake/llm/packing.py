"""Best-fit decreasing packing of tokenised documents into training sequences.

Best-fit decreasing places pieces from longest to shortest, each into the open
sequence with the least room that still holds it.  Lengths are whole numbers up
to the capacity, so the placement depends only on how many pieces have each
length: the plan is made once over those counts (a table no longer than the
capacity, whatever the corpus), moving whole ranges of equally full sequences
at a time, and every piece then looks up its own place by length and rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, stored
from .tokens import encoded, tokenizer_path

CAPACITY = 1024


class RoomTree:
    """Segment tree over remaining capacities: which have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = np.zeros(2 * self.size, bool)

    def set(self, room: int, is_open: bool) -> None:
        i = room + self.size
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        i = length + self.size
        while not self.open[i]:
            while i & 1:  # the subtree to the right of this one is under an ancestor
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        return i - self.size


def plan_placement(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` (pieces per length), as rules.

    A rule (length, first rank, first sequence, pieces per sequence, offset) puts
    the pieces of that length from that rank on into consecutive sequences.
    """
    tree, ranges = RoomTree(capacity), {}  # room -> [(first sequence, how many)]
    rules, sequences = [], 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            ranges.setdefault(room, []).append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            room = tree.tightest(length)
            if room is None:
                n = -(-(count - rank) // (capacity // length))
                put(capacity, sequences, n)
                sequences += n
                continue
            first, n = ranges[room].pop()
            if not ranges[room]:
                tree.set(room, False)
            each = min(room // length, count - rank)
            full = min(n, (count - rank) // each)
            rules.append((length, rank, first, each, capacity - room))
            rank += full * each
            put(room, first + full, n - full)
            put(room - each * length, first, full)
    return np.array(rules, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, buckets: int = 256) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset.

    Every piece needs a length from 1 to ``capacity``; pieces fill a sequence from
    offset 0 without gaps.  ``pieces`` is read twice and should be a stored table.
    Ranks within a length are counted in ``buckets`` parts, so that a length which
    most pieces have is still spread over many tasks.  No pieces: no rows.
    """
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    rules = plan_placement(counts, capacity)
    first = rules[:, 0] << 44 | rules[:, 1]
    order = np.argsort(first)
    first, rules = first[order], rules[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rule = rules[np.searchsorted(first, length.to_numpy() << 44 | rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - rule[:, 1]
        return pd.DataFrame({"sequence_id": rule[:, 2] + nth // rule[:, 3],
                             "offset": rule[:, 4] + nth % rule[:, 3] * rule[:, 0]})

    local = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")) - 1
    ranked = keyed.withColumn("_local", local).join(offsets, ["length", "_bucket"])
    placed = ranked.withColumn("_at", place("length", F.col("_before") + F.col("_local")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every whole text, and the ids themselves.

    A document is its token ids and the end id.  Longer ones are cut into pieces of
    ``capacity`` ids, the first of which may be shorter.  ``ids`` are little-endian
    unsigned 32-bit integers.  A null or empty text is one piece with the end id.
    """
    path = tokenizer_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, sizes in encoded(path, batch):
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[doc] - (pieces[doc] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                before = (np.cumsum(sizes) - sizes)[doc]
                found = [ids[a:b].tobytes() for a, b in zip((before + start).tolist(), (before + end).tolist())]
                columns = [part["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(end - start), pa.array(list(map(zlib.crc32, found)), pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(found, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def assemble(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of pieces with ids, sequence_id and offset: the training rows."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document stands: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset."""
    return pack(stored(token_pieces(docs, CAPACITY, tokenizer, with_ids=False), "pieces"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of at most 1024 tokens."""
    return pack_documents(documents(spark, corpus_dir))

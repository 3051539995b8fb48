"""Token-id tables in a byte-aligned variable-length coding.

The corpus is written in ascending doc_id order as blocks.  A block replaces each
id by its frequency rank within the block, so frequent ids take one byte, and
stores the ranks as 1 to 4 data bytes with their lengths apart, four to a control
byte.  Readers turn control bytes into lengths by table lookup and decode a whole
block with a few numpy operations.  Blocks are rows of a Parquet table: Spark
commits them atomically on any file system, so lost tasks leave no half files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, stored
from .tokens import encoded, tokenizer_path

BLOCK_TOKENS = 4_000_000
BLOCKS = ("part int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "ids_by_rank binary, control binary, data binary")
# Lengths (1 to 4) of the four values that a control byte describes.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by rank, control bytes, data bytes) of one block of ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    used = np.flatnonzero(counts)
    by_rank = used[np.argsort(-counts[used], kind="stable")]
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = control[:, 0] | control[:, 1] << 2 | control[:, 2] << 4 | control[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return by_rank.astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_block(n: int, ids_by_rank: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ``n`` ids of a block."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = raw[starts].astype(np.int64)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= raw[starts[longer] + k].astype(np.int64) << 8 * k
    return np.frombuffer(ids_by_rank, "<u4")[ranks]


def token_blocks(docs: DataFrame, tokenizer: str | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every whole text of ``docs`` as blocks, in ascending doc_id order of (part, block).

    A block ends with the document that brings it to ``block_tokens`` ids.  Null and
    empty texts have the end id alone; a null doc_id stands first.
    """
    path = tokenizer_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, lengths, doc_ids = TaskContext.get().partitionId(), 0, [], [], []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            values = [part, block, len(ids), doc_ids, lengths, *encode_block(ids)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, values))], schema)

        for batch in batches:
            for rows, ids, sizes in encoded(path, batch):
                names, sizes = rows["doc_id"].to_pylist(), sizes.tolist()
                first = at = start = 0  # of the documents, and of their ids, that are not held yet
                size = sum(map(len, held))
                for i, n in enumerate(sizes):
                    at, size = at + n, size + n
                    if size >= block_tokens or i == len(sizes) - 1:
                        held.append(ids[start:at])
                        lengths += sizes[first:i + 1]
                        doc_ids += names[first:i + 1]
                        first, start = i + 1, at
                    if size >= block_tokens:
                        yield row()
                        block, size, held, lengths, doc_ids = block + 1, 0, [], [], []
        if held:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("ids_by_rank", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, BLOCKS)


def read_token_blocks(blocks: DataFrame) -> DataFrame:
    """(part, block, doc_id, in_block, n_tokens, ids) of each document in a stored block
    table; ``in_block`` counts the ids before it in its block."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, b in enumerate(batch.drop_columns(["doc_ids", "lengths"]).to_pylist()):
                ids = decode_block(b["n_tokens"], b["ids_by_rank"], b["control"], b["data"])
                lengths = batch["lengths"][i].values.to_numpy()
                ends = np.cumsum(lengths)
                n = len(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, b["part"], np.int32)), pa.array(np.full(n, b["block"], np.int32)),
                    batch["doc_ids"][i].values, pa.array(ends - lengths), pa.array(lengths),
                    pa.array([ids[e - k:e].tobytes() for k, e in zip(lengths.tolist(), ends.tolist())], pa.binary())],
                    names=["part", "block", "doc_id", "in_block", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "part int, block int, doc_id long, in_block long, n_tokens long, ids binary")


def token_index(blocks: DataFrame) -> DataFrame:
    """(part, block, before): ids of all earlier blocks.  Parts are as many as the
    write had tasks; blocks are summed within their part first."""
    earlier = Window.unboundedPreceding, -1
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_before"))
    inner = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    return (blocks.select("part", "block", inner.alias("inner")).join(parts, "part")
            .select("part", "block", (F.col("part_before") + F.col("inner")).alias("before")))


def token_file_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the whole corpus as token blocks, read them back and return per document:
    doc_id, start, n_tokens and the crc32 of its ids."""
    blocks = stored(token_blocks(documents(spark, corpus_dir)), "token-blocks")
    rows = read_token_blocks(blocks).select("part", "block", "doc_id", "in_block", "n_tokens",
                                            F.crc32("ids").alias("ids_crc32"))
    return rows.join(token_index(blocks), ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("in_block")).alias("start"), "n_tokens", "ids_crc32")

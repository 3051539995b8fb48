"""Landing line tables as files, and reading landed trees back.

:func:`land_lines` writes every file of a line table to its own path under a
landing root.  The work is spread by Spark: rows are hash-partitioned by file,
sorted by line number within each partition and written by the tasks through
Arrow's filesystem layer (local, HDFS or object stores).  Each file is written
to a temporary name and renamed, so a retried or speculative task rewrites the
same complete file and a lost executor leaves no partial file behind.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import shared_dir

MANIFEST = pa.schema([("file_path", pa.string()), ("lines", pa.int64()), ("bytes", pa.int64())])


def _fs_and_root(root: str):
    from pyarrow import fs as pafs

    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    if root.startswith(("s3a://", "s3n://")):  # Hadoop's names for what Arrow calls s3
        root = "s3" + root[3:]
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), os.path.abspath(root)


def _writer(root: str, newline: str, stamp: bool):
    """A task that writes sorted lines, one slice of a batch at a time, to the file they belong to."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _fs_and_root(root)
        stamps = stamp and type(fs).__name__ == "LocalFileSystem"
        made: set[str] = set()
        done: list[tuple[str, int, int]] = []
        stream = name = tmp = last = latest = None
        lines = size = 0

        def close() -> None:
            if stream is None:
                return
            stream.close()
            if stamps and latest is not None:
                os.utime(tmp, (latest, latest))
            fs.move(tmp, f"{base}/{name}")
            done.append((name, lines, size))

        for batch in batches:
            path, no = batch["path"], batch["no"].to_numpy()
            starts = np.append(True, pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False))[:len(path)]
            # A row with the number of the one before is a copy of the same line.
            new = np.append(True, no[1:] != no[:-1])[:len(path)] | starts
            starts = np.flatnonzero(starts).tolist()
            for start, end in zip(starts, [*starts[1:], len(path)]):
                if path[start].as_py() == name:
                    new[start] = no[start] != last
                else:
                    close()
                    name, lines, size, latest = path[start].as_py(), 0, 0, None
                    folder = f"{base}/{name}".rsplit("/", 1)[0]
                    if folder not in made:
                        fs.create_dir(folder, recursive=True)
                        made.add(folder)
                    tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
                    stream = fs.open_output_stream(tmp)
                last = no[end - 1]
                text = batch["line"].slice(start, end - start).filter(pa.array(new[start:end])).to_pylist()
                data = "".join(line + newline for line in text).encode("utf-8")
                stream.write(data)
                lines, size = lines + len(text), size + len(data)
                if stamps:
                    latest = max(filter(None, [latest, pc.max(batch["stamp"].slice(start, end - start)).as_py()]), default=None)
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(MANIFEST.names, row)) for row in done], MANIFEST)

    return write


def land_lines(df: DataFrame, root: str, path_col: str = "file_path",
               line_no_col: str = "line_no", line_col: str = "line",
               newline: str = "\n", time_col: str | None = None) -> DataFrame:
    """Write each file of a line table under ``root`` and return a manifest.

    ``path_col`` is the file's path relative to ``root``; lines are written in
    ``line_no_col`` order, each followed by ``newline``.  Rows repeating a
    (path, line number) are one physical line and are written once.  A file
    that is landed again is replaced whole.

    Returns the lazy manifest (file_path, lines, bytes): the files are written
    when it is evaluated, once per evaluation.  :func:`land` evaluates it once
    and returns only totals.  With ``time_col`` (a timestamp) a file on a
    local filesystem gets its latest value as modification time, so file
    streams pick files up in landing order.
    """
    cols = [F.col(path_col).alias("path"), F.col(line_no_col).alias("no"),
            F.col(line_col).alias("line")]
    if time_col:
        cols.append((F.unix_micros(time_col) / F.lit(1e6)).alias("stamp"))
    rows = df.select(*cols).repartition("path").sortWithinPartitions("path", "no")
    return rows.mapInArrow(_writer(root, newline, bool(time_col)), "file_path string, lines long, bytes long")


def land(df: DataFrame, root: str, **kwargs) -> dict:
    """Land a line table under ``root`` now; return file, line and byte totals."""
    totals = (land_lines(df, root, **kwargs)
              .agg(F.count("*").alias("files"), F.sum("lines").alias("lines"),
                   F.sum("bytes").alias("bytes"))
              .first())
    return {"files": totals["files"], "lines": totals["lines"] or 0,
            "bytes": totals["bytes"] or 0}


def read_text_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read every file under ``root`` back as (file_path, line_no, line).

    ``file_path`` is relative to ``root``.  A trailing newline ends the last line rather
    than starting an empty one.  Lines are numbered within the split of a file that a task reads,
    and the lines of the file's earlier splits are added, so no file is read whole.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rel = F.regexp_replace("_metadata.file_path", r"^.*?" + _path_tail_pattern(root.rstrip("/")) + "/", "")
    lines = reader.text(root).select(rel.alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
                                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    numbered = lines.withColumn("nth", F.row_number().over(Window.partitionBy("file_path", "split").orderBy("at")))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = numbered.groupBy("file_path", "split").agg(F.max("nth").alias("lines")).select(
        "file_path", "split", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return numbered.join(splits, ["file_path", "split"]).select(
        "file_path", (F.col("before") + F.col("nth")).cast("int").alias("line_no"), "line")


LISTED = "path string, size long, modified timestamp"


def _lister(root: str):
    """A task that lists the entries of folders, without hidden ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        fs, _ = _fs_and_root(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = [x for x in fs.get_file_info(pafs.FileSelector(folder)) if not x.base_name.startswith((".", "_"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.path for x in found], pa.string()), pa.array([x.size or 0 for x in found], pa.int64()),
                     pa.array([x.mtime_ns // 1000 if x.mtime_ns else 0 for x in found], pa.timestamp("us", "UTC")),
                     pa.array([x.type == pafs.FileType.Directory for x in found], pa.bool_())],
                    names=["path", "size", "modified", "is_folder"])

    return run


def tree_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, size, modified) of every file under ``root`` at any depth, without hidden ones.

    Tasks list the folders, one level of the tree after another, so a tree of very many small files
    is never listed by the driver.
    """
    shared_dir(spark)
    folders = spark.createDataFrame([(_fs_and_root(root)[1],)], "path string")
    files = spark.createDataFrame([], LISTED)
    while not folders.isEmpty():
        level = (folders.repartition(spark.sparkContext.defaultParallelism * 4, "path")
                 .mapInArrow(_lister(root), f"{LISTED}, is_folder boolean").checkpoint())
        files = files.unionAll(level.filter("NOT is_folder").drop("is_folder"))
        folders = level.filter("is_folder").select("path")
    return files


def _reader(root: str, block: int = 2 ** 18, rows: int = 20_000):
    """A task that reads files line by line, a block at a time."""
    def lines(fs, path: str) -> Iterator[list[bytes]]:
        rest = b""
        with fs.open_input_stream(path) as stream:
            while data := stream.read(block):
                whole, newline, rest = (rest + data).rpartition(b"\n")
                yield (whole + newline).splitlines()
        yield rest.splitlines()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _fs_and_root(root)
        paths: list[str] = []
        held: list[bytes] = []
        size = 0

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(held, pa.binary())], names=["path", "line"])

        for batch in batches:
            for path in batch["path"].to_pylist():
                for part in lines(fs, path):
                    held += part
                    paths += [path] * len(part)
                    size += sum(map(len, part))
                    if len(held) >= rows or size >= block:
                        yield full()
                        paths, held, size = [], [], 0
        yield full()

    return run


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """(path, line) of the files under ``root`` that ``files`` (a table or a stream) names by ``path``.

    Lines end as in Spark's text reader, but a file costs a task no more than opening it, so
    many small files are read as fast as few large ones.
    """
    dealt = files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInArrow(_reader(root), "path string, line binary").select("path", F.col("line").cast("string").alias("line"))


def make_folders(*paths: str) -> None:
    """Create folders that do not exist yet, so that a feed without files reads as empty."""
    for path in paths:
        fs, folder = _fs_and_root(path)
        fs.create_dir(folder, recursive=True)


def _path_tail_pattern(base: str) -> str:
    import re

    tail = base.split("://", 1)[-1]
    if tail.startswith("file:"):
        tail = tail[len("file:"):]
    return re.escape(tail.lstrip("/"))


def _ship_by_value() -> None:
    """Send this module's task code with the tasks, so executors need not
    have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

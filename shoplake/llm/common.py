"""Reading corpus tables and cutting long plans with stored tables."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import shared_dir


def corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder.

    Python workers on this machine look for the package where the session runs it;
    on a cluster it must be installed.
    """
    home = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, home]))
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return corpus_table(spark, corpus_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the shared checkpoint folder and read back.

    Unlike a cache it survives lost executors, and its rows are computed once
    however often later steps read them.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df``, to be broadcast in a join if it has at most ``max_rows`` narrow rows.

    Beyond that it is returned as it is, and the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

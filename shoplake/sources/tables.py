"""Stored tables: overwrite, partitioned overwrite, read back, catalog names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Replace (or append to) the table at ``path``.

    A partitioned write is rebalanced on its partition columns first, so each
    partition folder gets a few well-sized files instead of one file per
    upstream task; adaptive execution splits a hot partition into several.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", True)
    if partition_by:
        # Full overwrite: partitions absent from this run disappear.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` in place of the partitions it has rows for; the files of all others stay.

    ``df`` may read the table at ``path``: old files go when the new ones are complete.
    """
    (df.hint("rebalance", *partition_by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any filesystem Spark can reach."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
               merge_schema: bool = False) -> DataFrame:
    """Read the current rows of a stored table by location.

    A table that was never written (an ingest that found no files) reads as
    empty when its schema is given.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", True)
    return reader.load(path)


def partition_folder(column: str, value) -> str:
    """The name of the folder that holds the rows with this value (a date, a number or None)."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_partitions(spark: SparkSession, path: str, column: str, values: Iterable, schema, fmt: str = "parquet") -> DataFrame:
    """The rows of a table partitioned by ``column`` that have one of ``values``.

    Only the folders of these values are listed, however many partitions the table has.
    """
    folders = [f"{path}/{partition_folder(column, v)}" for v in values]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).option("basePath", path).load(folders)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def register_table(spark: SparkSession, name: str, path: str, schema, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> None:
    """Point the catalog name ``db.table`` at ``path``, replacing an older entry.

    The database is created when missing.  The columns are stated, so a table without
    rows can be registered.  Partitioned tables get their partitions re-discovered,
    so a rewrite shows no stale partition.
    """
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its catalog name."""
    return spark.table(name)

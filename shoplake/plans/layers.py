"""The three layer jobs of the lake and the end-to-end refresh.

* bronze: landed order CSVs are typed and overwrite the bronze orders table;
  landed event files are streamed into the append-only bronze events table.
* silver: both bronze tables are deduplicated and overwrite partitioned
  silver tables (orders by year/month/day, events by event date).
* gold: the daily conversion fact overwrites a table partitioned by run date,
  so the live table holds the latest run only.

Failure order: bronze loads events even when the
orders load fails and raises the first error at the end; silver skips the
events rebuild when orders fail; the refresh stops at the first failed layer.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Lake
from ..schemas import FACT_SCHEMA, SILVER_EVENT_SCHEMA, SILVER_ORDER_SCHEMA, TYPED_EVENT_SCHEMA, \
    TYPED_ORDER_SCHEMA, WIDENED_TYPED_EVENT_SCHEMA
from ..sources.csv_tree import read_csv_tree
from ..sources.files import make_folders
from ..sources.tables import conform, path_exists, read_named, read_table, register_table, write_table
from ..streaming.ingest import ingest_events
from .conversion import daily_conversion
from .refine import clean_events, clean_orders, type_orders


VERSION_SCHEMA = "version long, folder string, file string"


# -- bronze -----------------------------------------------------------------

def load_bronze_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    """Type every landed order CSV and overwrite the bronze orders table."""
    typed = type_orders(read_csv_tree(spark, lake.landing_orders))
    write_table(typed, lake.bronze_orders, fmt=lake.fmt)
    return read_bronze_orders(spark, lake)


def load_bronze_events(spark: SparkSession, lake: Lake, timeout: float | None = None) -> DataFrame:
    """Stream all available landed event files into the bronze events table."""
    ingest_events(spark, lake.landing_events, lake.bronze_events,
                  lake.checkpoint("bronze_events"), tz=lake.tz, fmt=lake.fmt, timeout=timeout)
    return read_bronze_events(spark, lake)


def read_bronze_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.bronze_orders, lake.fmt, TYPED_ORDER_SCHEMA)


def read_bronze_events(spark: SparkSession, lake: Lake, widened: bool = False) -> DataFrame:
    """Bronze events; ``widened`` adds the fields of the widened schema, null in older files.

    Files that were compacted are read from the compacted version, the others as the stream left them.
    """
    schema = WIDENED_TYPED_EVENT_SCHEMA if widened else TYPED_EVENT_SCHEMA
    sink = read_table(spark, lake.bronze_events, lake.fmt, schema)
    version = latest_compaction(spark, lake)
    if version is None:
        return sink
    folder, covered = version
    rows = spark.read.format(lake.fmt).schema(schema).load(folder)
    later = sorted(set(sink.inputFiles()) - covered)
    return rows.unionAll(spark.read.format(lake.fmt).schema(schema).load(later)) if later else rows


def latest_compaction(spark: SparkSession, lake: Lake) -> tuple[str, set[str]] | None:
    """The folder of the newest compacted version and the stream's files that it holds."""
    versions = read_table(spark, lake.bronze_event_versions, schema=VERSION_SCHEMA)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    rows = versions.filter(F.col("version") == newest).collect()  # as many as Spark's own list of the files
    return rows[0]["folder"], {r["file"] for r in rows}


def compact_bronze_events(spark: SparkSession, lake: Lake, target_bytes: int = 128 * 2 ** 20) -> None:
    """Rewrite all bronze events of now into files of about ``target_bytes``.

    The rows go to a new folder.  The version table then names it and the stream's files it holds, in one commit,
    so readers see either the old files or the new ones.  The stream's own files and checkpoint stay
    untouched: a later ingest still adds unseen files only.
    """
    files = read_table(spark, lake.bronze_events, lake.fmt, TYPED_EVENT_SCHEMA).inputFiles()
    if not files:
        return
    rows = read_bronze_events(spark, lake, widened=True)
    sizes = spark.read.format("binaryFile").load(rows.inputFiles()).select("length")
    size = sizes.agg(F.sum("length")).first()[0]
    version = time.time_ns()
    folder = f"{lake.bronze_events}_compacted/{version}"
    rows.repartition(-(-size // target_bytes)).write.format(lake.fmt).save(folder)
    record = spark.createDataFrame([(version, folder, f) for f in files], VERSION_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(lake.bronze_event_versions)


def build_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load orders then events; events load even if orders fail.

    Returns (table_name, rows) for both tables; raises the first error after
    both loads were attempted.
    """
    errors: list[BaseException] = []
    counts: dict[str, int] = {}
    for name, load in (("orders", load_bronze_orders), ("events", load_bronze_events)):
        try:
            counts[name] = load(spark, lake).count()
        except Exception as exc:  # keep going; the first error is raised below
            errors.append(exc)
    if errors:
        raise errors[0]
    return _counts_frame(spark, counts)


# -- silver -----------------------------------------------------------------

def build_silver_orders(spark: SparkSession, lake: Lake, bronze: DataFrame | None = None) -> DataFrame:
    """Deduplicate bronze orders and overwrite silver orders by year/month/day."""
    bronze = read_bronze_orders(spark, lake) if bronze is None else bronze
    write_table(clean_orders(bronze), lake.silver_orders, ["year", "month", "day"], lake.fmt)
    return read_silver_orders(spark, lake)


def build_silver_events(spark: SparkSession, lake: Lake, bronze: DataFrame | None = None) -> DataFrame:
    """Deduplicate bronze events and overwrite silver events by event date."""
    bronze = read_bronze_events(spark, lake) if bronze is None else bronze
    write_table(clean_events(bronze, lake.tz), lake.silver_events, ["event_date"], lake.fmt)
    return read_silver_events(spark, lake)


def read_silver_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    return conform(read_table(spark, lake.silver_orders, lake.fmt, SILVER_ORDER_SCHEMA),
                   SILVER_ORDER_SCHEMA)


def read_silver_events(spark: SparkSession, lake: Lake) -> DataFrame:
    return conform(read_table(spark, lake.silver_events, lake.fmt, SILVER_EVENT_SCHEMA),
                   SILVER_EVENT_SCHEMA)


def build_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild silver orders, then silver events; stop at the first failure."""
    orders = build_silver_orders(spark, lake).count()
    events = build_silver_events(spark, lake).count()
    return _counts_frame(spark, {"orders": orders, "events": events})


# -- gold -------------------------------------------------------------------

def publish_fact(spark: SparkSession, lake: Lake, fact: DataFrame) -> DataFrame:
    """Overwrite the gold fact, partitioned by run date, and read it back."""
    write_table(fact, lake.gold_fact, ["inserted_at"], lake.fmt)
    return read_fact(spark, lake)


def read_fact(spark: SparkSession, lake: Lake) -> DataFrame:
    return conform(read_table(spark, lake.gold_fact, lake.fmt, FACT_SCHEMA), FACT_SCHEMA)


def build_gold(spark: SparkSession, lake: Lake, as_of: dt.date | str,
               money_scale: int | None = None, database: str | None = None) -> DataFrame:
    """Compute the fact from the stored silver tables and publish it.

    With ``database`` they are read by the names that :func:`register_silver` gave them.
    """
    if database:
        events, orders = (read_named(spark, f"{database}.{t}") for t in ("silver_events", "silver_orders"))
    else:
        events, orders = read_silver_events(spark, lake), read_silver_orders(spark, lake)
    return publish_fact(spark, lake, daily_conversion(events, orders, as_of, money_scale))


# -- catalog and refresh ----------------------------------------------------

LAKE_TABLES = ("bronze_orders", "bronze_events", "silver_orders", "silver_events",
               "daily_conversion")


def register_silver(spark: SparkSession, lake: Lake, database: str) -> None:
    """Give the stored silver tables names, so that the gold job needs no paths."""
    for table, path, schema, parts in (
            ("silver_orders", lake.silver_orders, SILVER_ORDER_SCHEMA, ["year", "month", "day"]),
            ("silver_events", lake.silver_events, SILVER_EVENT_SCHEMA, ["event_date"])):
        register_table(spark, f"{database}.{table}", path, schema, lake.fmt, parts)


def register_lake(spark: SparkSession, lake: Lake, database: str = "lake") -> DataFrame:
    """Register every stored layer under ``database`` and count each by name."""
    spec = {
        "bronze_orders": (lake.bronze_orders, TYPED_ORDER_SCHEMA, None),
        "bronze_events": (lake.bronze_events, TYPED_EVENT_SCHEMA, None),
        "silver_orders": (lake.silver_orders, SILVER_ORDER_SCHEMA, ["year", "month", "day"]),
        "silver_events": (lake.silver_events, SILVER_EVENT_SCHEMA, ["event_date"]),
        "daily_conversion": (lake.gold_fact, FACT_SCHEMA, ["inserted_at"]),
    }
    counts = {}
    for table in LAKE_TABLES:
        path, schema, partition_by = spec[table]
        name = f"{database}.{table}"
        if not path_exists(spark, path):  # a feed without rows may have stored nothing yet
            make_folders(path)
        register_table(spark, name, path, schema, lake.fmt, partition_by)
        counts[name] = spark.table(name).count()
    return _counts_frame(spark, counts)


def refresh(spark: SparkSession, lake: Lake, as_of: dt.date | str, database: str | None = "lake",
            money_scale: int | None = None) -> DataFrame:
    """Bronze, silver and gold in order for ``as_of``; stop at a failed layer.

    Registers the tables under ``database`` when given, and returns the
    stored fact.
    """
    build_bronze(spark, lake)
    build_silver(spark, lake)
    fact = build_gold(spark, lake, as_of, money_scale)
    if database:
        register_lake(spark, lake, database)
    return fact


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")

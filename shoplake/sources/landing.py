"""Writing feeds into landing trees in the shop's landing layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PIPELINE_TZ, Lake
from ..functions.parsing import local_date, local_time_text, parse_instant
from ..operators.ranking import running_before
from ..schemas import EVENT_FIELDS
from .files import land, make_folders, read_text_tree
from .lines import run_date_of

LANDING_EVENT_SCHEMA = ("arrival_date DATE, event_time STRING, customer_id INT, page STRING, "
                        "channel STRING, device STRING, session_id STRING")


def land_order_drops(order_lines: DataFrame, root: str, run_dates: list | None = None) -> dict:
    """Write the order export files of the given run dates (all when None)
    under ``root``; files already there with the same names are replaced,
    files of other run dates are not touched."""
    rows = order_lines
    if run_dates is not None:
        rows = rows.filter(run_date_of("file_path").isin(list(run_dates)))
    return land(rows, root, path_col="file_path")


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """A landing tree read back as (file_path, line_no, line)."""
    return read_text_tree(spark, root)


def land_events_json(events: DataFrame, root: str, tz: str = PIPELINE_TZ,
                     max_records_per_file: int | None = None) -> None:
    """Append typed events with ``arrival_ts`` as uncompressed JSON lines, one
    folder per local arrival date; event_time is written as local wall-clock
    text with microseconds so reading it back loses nothing.
    ``max_records_per_file`` bounds each landed file, as a delivery buffer does."""
    out = events.select(
        local_date("arrival_ts", tz).alias("arrival_date"),
        local_time_text("event_time", tz).alias("event_time"),
        *[F.col(c) for c in EVENT_FIELDS if c != "event_time"])
    writer = out.write.mode("append").partitionBy("arrival_date").option("compression", "none")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.json(root)


def read_landed_events(spark: SparkSession, root: str, tz: str = PIPELINE_TZ) -> DataFrame:
    """Landed event JSON read back and typed: arrival_date and the six columns."""
    raw = spark.read.schema(LANDING_EVENT_SCHEMA).json(root)
    return raw.select("arrival_date", parse_instant("event_time", tz).alias("event_time"),
                      *[c for c in EVENT_FIELDS if c != "event_time"])


def land_feed(lines: DataFrame, lake: Lake, time_col: str | None = None) -> dict:
    """Land a line table of orders or events in ``lake``, under the paths that its rows name.
    The landing folders are made even if there are no rows, so that readers find them."""
    make_folders(lake.landing_orders, lake.landing_events)
    path = "file_path" if "file_path" in lines.columns else "delivery_file"
    return land(lines, lake.root, path_col=path, time_col=time_col)


def delivery_buffers(records: DataFrame, tz: str = PIPELINE_TZ, seconds: int = 60, max_bytes: int = 5 * 2 ** 20) -> DataFrame:
    """The file that each record (line, arrival_ts, delivery_file, line_no) is delivered in.

    Adds file_path (a folder per local arrival date), row_id (the order within a file) and size in
    bytes.  A file holds arrivals of one clock period of ``seconds`` and at most ``max_bytes``; only a single
    larger record exceeds them, in a file of its own.  Records over half the limit get a
    file each, and the others go to a new file each time half the limit is reached, so files can be cut
    anywhere in the feed at once and still number at most two for each full one.
    """
    half = max_bytes // 2
    sized = records.select(
        "line", "arrival_ts", "delivery_file", "line_no", (F.octet_length("line") + 1).cast("long").alias("size"),
        local_date("arrival_ts", tz).alias("arrival_date"),
        F.floor(F.unix_micros("arrival_ts") / (seconds * 1_000_000)).alias("period"))
    sized = sized.withColumn("small", F.when(F.col("size") <= half, F.col("size")).otherwise(0))
    placed = running_before(sized, ["arrival_date", "period"], ["arrival_ts", "delivery_file", "line_no"], "small")
    buffer = F.when(F.col("size") <= half, F.expr(f"string(before div {half})")).otherwise(F.concat(F.lit("single-"), "row_id"))
    name = F.concat_ws("-", F.lit("events"), F.col("period") * seconds, buffer)
    return placed.select("line", "arrival_ts", "row_id", "size",
                         F.concat("arrival_date", F.lit("/"), name, F.lit(".json")).alias("file_path"))


def land_buffered(records: DataFrame, root: str, tz: str = PIPELINE_TZ, seconds: int = 60,
                  max_bytes: int = 5 * 2 ** 20) -> DataFrame:
    """Land records unchanged in bounded files under ``root`` and report on the landed folders.

    One row per arrival_date: records, bytes, files, largest_file_bytes and longest_span_seconds.
    Sizes and records are read back from the files.
    """
    placed = delivery_buffers(records, tz, seconds, max_bytes).checkpoint()
    make_folders(root)
    land(placed, root, line_no_col="row_id")
    spark = records.sparkSession
    landed = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(root)
              .groupBy(F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("file_path"), "_metadata.file_size")
              .agg(F.count(F.lit(1)).alias("records")))
    arrivals = placed.groupBy("file_path").agg(
        (F.max(F.unix_micros("arrival_ts")) - F.min(F.unix_micros("arrival_ts"))).alias("span"))
    return (landed.join(arrivals, "file_path").groupBy(F.split("file_path", "/")[0].cast("date").alias("arrival_date"))
            .agg(F.sum("records").alias("records"), F.sum("file_size").alias("bytes"), F.count(F.lit(1)).alias("files"),
                 F.max("file_size").alias("largest_file_bytes"), (F.max("span") / 1e6).alias("longest_span_seconds")))

"""Landed feeds held as line tables, and their typing.

A line table keeps every landed file line by line: ``order_lines``
(file_path, line_no, line), ``event_lines`` (delivery_file, arrival_ts,
line_no, line) and ``delivery_failures``.  Typing a line table in place gives
exactly the rows that Spark's CSV and JSON file readers give for the landed
files (same parsers, same options), without first writing the files out:
the CSV header is line 1 of each ``.csv`` file, blank lines give no row, and
a JSON line that is not an object gives an all-NULL row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PIPELINE_TZ
from ..functions.parsing import is_blank, local_date, parse_amount, parse_date, parse_instant
from ..schemas import EVENT_FIELDS, EVENT_JSON_SCHEMA, ORDER_FIELDS, ORDER_TEXT_DDL

ORDER_LINES = "order_lines"
EVENT_LINES = "event_lines"
DELIVERY_FAILURES = "delivery_failures"

# Landing path prefixes of the two feeds.
ORDERS_PREFIX = "landing/batch/orders/"
EVENTS_PREFIX = "landing/streaming/events/"


def read_line_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed line table (Parquet) from ``source_dir``.

    A table of a handful of splits would leave most cores idle while lines are parsed, so
    it is spread over them.  Tables of more splits are never shuffled, however many
    cores there are.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, 16):
        df = df.repartition(min(cores, 64))
    return df


def run_date_of(path) -> Column:
    """Run date of an order drop: the yyyy-MM-dd folder after the orders prefix."""
    path = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(path, r"(?:^|/)landing/batch/orders/(\d{4}-\d{2}-\d{2})/", 1)
    return parse_date(text)


def parsed_once(df: DataFrame, keep: list[str], parsed: Column) -> DataFrame:
    """Expand a parsed struct into columns, parsed exactly once per row.

    Without this, the optimizer substitutes the parser expression into every
    later use of its fields when it pushes filters and merges projections,
    and each use re-parses the line.  Expanding through a generator keeps the
    parse in one place; later filters stop above it.
    """
    return df.select(*keep, F.inline(F.array(parsed)))


def csv_fields(line) -> Column:
    """One CSV line split into the five order fields by position.

    Standard quoting; an empty field is NULL; missing trailing fields are NULL
    and extra fields are dropped, as in Spark's permissive CSV reader.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.from_csv(line, ORDER_TEXT_DDL, {"mode": "PERMISSIVE"})


def order_data_lines(order_lines: DataFrame) -> DataFrame:
    """Lines of ``.csv`` files that hold data: not the header, not blank."""
    return order_lines.filter(
        F.col("file_path").endswith(".csv") & (F.col("line_no") > 1)
        & ~F.col("line").rlike(r"^\s*$"))


def typed_orders(order_lines: DataFrame, keep: list[str] | None = None,
                 keep_text: bool = False) -> DataFrame:
    """Typed orders from an ``order_lines`` table.

    One row per data line (repeats kept).  ``total_amount`` is the field read
    as a decimal number, ``order_date`` a valid yyyy-MM-dd date, the text
    columns keep their exact text.  ``keep`` carries source columns along;
    ``keep_text`` adds the untyped fields as ``<field>_text``.
    """
    keep = keep or []
    rows = parsed_once(order_data_lines(order_lines), keep, csv_fields("line"))
    text = [F.col(n).alias(f"{n}_text") for n in ORDER_FIELDS] if keep_text else []
    return rows.select(*keep, *typed_order_columns(), *text)


def typed_order_columns(prefix: str = "") -> list[Column]:
    """The five typed order columns from text fields named ``<prefix><field>``."""
    return [
        F.col(f"{prefix}order_id").alias("order_id"),
        parse_date(f"{prefix}order_date").alias("order_date"),
        F.col(f"{prefix}customer_id").alias("customer_id"),
        F.col(f"{prefix}sales_channel").alias("sales_channel"),
        parse_amount(f"{prefix}total_amount").alias("total_amount"),
    ]


def event_data_lines(event_lines: DataFrame) -> DataFrame:
    """Lines of ``.json`` files that are not blank."""
    return event_lines.filter(F.col("delivery_file").endswith(".json") & ~is_blank("line"))


def typed_event_columns(parsed: str, tz: str) -> list[Column]:
    """The six typed event columns from a parsed JSON struct column."""
    return [
        parse_instant(F.col(f"{parsed}.event_time"), tz).alias("event_time"),
        F.col(f"{parsed}.customer_id").alias("customer_id"),
        F.col(f"{parsed}.page").alias("page"),
        F.col(f"{parsed}.channel").alias("channel"),
        F.col(f"{parsed}.device").alias("device"),
        F.col(f"{parsed}.session_id").alias("session_id"),
    ]


def typed_events(event_lines: DataFrame, tz: str = PIPELINE_TZ,
                 keep: list[str] | None = None, schema=EVENT_JSON_SCHEMA) -> DataFrame:
    """Typed events from an ``event_lines`` table, one row per non-blank line.

    ``customer_id`` is a JSON integer in 32-bit range or NULL; ``event_time``
    is typed by :func:`parse_instant`.  ``keep`` carries source columns along.
    """
    keep = keep or []
    rows = parsed_once(event_data_lines(event_lines), keep, F.from_json("line", schema))
    rows = rows.select(*keep, F.struct(*[f.name for f in schema.fields]).alias("j"))
    extra = [F.col(f"j.{f.name}").alias(f.name) for f in schema.fields
             if f.name not in EVENT_FIELDS]
    return rows.select(*keep, *typed_event_columns("j", tz), *extra)


def with_event_date(events: DataFrame, tz: str = PIPELINE_TZ) -> DataFrame:
    """Add the local calendar date of ``event_time``."""
    return events.withColumn("event_date", local_date("event_time", tz))

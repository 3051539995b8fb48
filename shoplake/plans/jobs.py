"""Runnable jobs over a folder of landed line tables.

Each job takes a SparkSession and ``source_dir``, the folder holding the
landed feeds as line tables (``order_lines.parquet``, ``event_lines.parquet``,
``delivery_failures.parquet``), and returns a DataFrame.  Jobs that store
tables write them into a fresh lake under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they stored, read back.

Report jobs type and clean the feeds in the same plan (see
:mod:`shoplake.sources.lines`); in a standing lake the same report functions
take the stored silver tables instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import PIPELINE_TZ, Lake, run_lake
from ..functions.parsing import parse_instant
from ..schemas import EVENT_FIELDS, TYPED_EVENT_SCHEMA, WIDENED_EVENT_FIELDS, WIDENED_EVENT_JSON_SCHEMA
from ..sources.files import make_folders
from ..sources.landing import land_events_json as write_events_json
from ..sources.landing import land_buffered, land_feed, land_order_drops, read_landed_events, read_landed_lines
from ..streaming import reports
from ..streaming.ingest import ingest_events
from ..sources.lines import DELIVERY_FAILURES, EVENT_LINES, ORDER_LINES, read_line_table, run_date_of, \
    typed_events, typed_orders
from . import attribution, changes, customers, feeds, layers, models, traffic
from .conversion import daily_conversion as conversion_fact
from .refine import clean_events, clean_orders

# Run date used when a job is not given one.
DEFAULT_AS_OF = dt.date(2024, 6, 10)


# -- shared inputs ----------------------------------------------------------

def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_line_table(spark, source_dir, ORDER_LINES)


def event_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_line_table(spark, source_dir, EVENT_LINES)


def typed_orders_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_orders(order_lines(spark, source_dir))


def bronze_orders_of(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Typed orders as the bronze table holds them: one row per physical line
    (copies of a line, equal in file and line number, are one line)."""
    lines = order_lines(spark, source_dir).dropDuplicates(["file_path", "line_no"])
    return typed_orders(lines, **kwargs)


def typed_events_of(spark: SparkSession, source_dir: str, tz: str = PIPELINE_TZ) -> DataFrame:
    return typed_events(event_lines(spark, source_dir), tz)


def bronze_events_of(spark: SparkSession, source_dir: str, tz: str = PIPELINE_TZ,
                     **kwargs) -> DataFrame:
    """Typed events as the bronze table holds them: one row per physical line
    (copies of a line, equal in delivery file and line number, are one line)."""
    lines = event_lines(spark, source_dir).dropDuplicates(["delivery_file", "line_no"])
    return typed_events(lines, tz, **kwargs)


def silver_orders_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_orders(typed_orders_of(spark, source_dir))


def silver_events_of(spark: SparkSession, source_dir: str, tz: str = PIPELINE_TZ) -> DataFrame:
    return clean_events(typed_events_of(spark, source_dir, tz), tz)


def land_feeds(spark: SparkSession, source_dir: str, lake: Lake,
               events: DataFrame | None = None, orders: DataFrame | None = None) -> dict:
    """Write the landed order and event files of ``source_dir`` into ``lake``.

    The line tables carry paths relative to the lake root.  ``events`` and
    ``orders`` replace the full line tables, e.g. to land a subset first.
    """
    orders = order_lines(spark, source_dir) if orders is None else orders
    events = event_lines(spark, source_dir) if events is None else events
    return {"orders": land_feed(orders, lake), "events": land_feed(events, lake)}


# -- lake layers ------------------------------------------------------------

def daily_conversion(spark: SparkSession, source_dir: str,
                     as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The daily conversion fact over cleaned feeds, stored partitioned by run date."""
    fact = conversion_fact(silver_events_of(spark, source_dir),
                           silver_orders_of(spark, source_dir), as_of)
    return layers.publish_fact(spark, run_lake(spark, "daily_conversion"), fact)


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the order files, read the CSV tree and overwrite bronze orders."""
    lake = run_lake(spark, "bronze_orders")
    land_feed(order_lines(spark, source_dir), lake)
    return layers.load_bronze_orders(spark, lake)


def bronze_events_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the event files and stream them into the bronze events table."""
    lake = run_lake(spark, "bronze_events")
    land_feed(event_lines(spark, source_dir), lake)
    return layers.load_bronze_events(spark, lake)


def bronze_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both bronze loads in one job: (table_name, rows)."""
    lake = run_lake(spark, "bronze_build")
    land_feeds(spark, source_dir, lake)
    return layers.build_bronze(spark, lake)


def compact_bronze_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the event files, then rewrite the many small bronze files into few large ones."""
    lake = run_lake(spark, "compaction")
    land_feed(event_lines(spark, source_dir), lake)
    layers.load_bronze_events(spark, lake)
    layers.compact_bronze_events(spark, lake)
    return layers.read_bronze_events(spark, lake)


def single_layer_runs(spark: SparkSession, source_dir: str, first_day: str = "2024-05-01",
                      as_of: dt.date | str = DEFAULT_AS_OF, database: str = "lake") -> DataFrame:
    """Run single layers on a lake that persists, before and after the files from ``first_day`` on land.

    One row per run with the sizes of all tables after it: a run changes its own layer only.
    """
    lake = run_lake(spark, "single_layers")
    orders, events = order_lines(spark, source_dir), event_lines(spark, source_dir)
    midnight = parse_instant(F.lit(f"{first_day}T00:00:00"), lake.tz)
    early_files = events.groupBy("delivery_file").agg(F.min("arrival_ts").alias("first")).filter(F.col("first") < midnight)
    early_order = F.coalesce(run_date_of("file_path") < F.lit(first_day).cast("date"), F.lit(False))
    run_layer = {"bronze": lambda: layers.build_bronze(spark, lake),
                 "silver": lambda: (layers.build_silver(spark, lake), layers.register_silver(spark, lake, database)),
                 "gold": lambda: layers.build_gold(spark, lake, as_of, database=database)}
    land_feeds(spark, source_dir, lake, events.join(early_files, "delivery_file", "left_semi"), orders.filter(early_order))
    rows = []
    for run, layer in enumerate(("bronze", "silver", "gold", "bronze", "gold", "silver", "gold"), 1):
        if run == 4:
            land_feeds(spark, source_dir, lake, events.join(early_files, "delivery_file", "left_anti"), orders.filter(~early_order))
        run_layer[layer]()
        sizes = [read(spark, lake).count() for read in (layers.read_bronze_orders, layers.read_bronze_events,
                                                        layers.read_silver_orders, layers.read_silver_events)]
        fact = layers.read_fact(spark, lake).agg(F.sum("daily_visits"), F.sum("daily_orders")).first()
        rows.append((run, layer, *sizes, fact[0] or 0, fact[1] or 0))
    return spark.createDataFrame(rows, "run int, layer string, bronze_orders long, bronze_events long, silver_orders long, "
                                       "silver_events long, fact_visits long, fact_orders long")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders deduplicated and stored partitioned by year/month/day."""
    lake = run_lake(spark, "silver_orders")
    return layers.build_silver_orders(spark, lake, typed_orders_of(spark, source_dir))


def silver_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed events deduplicated and stored partitioned by event date."""
    lake = run_lake(spark, "silver_events")
    return layers.build_silver_events(spark, lake, typed_events_of(spark, source_dir, lake.tz))


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both silver rebuilds from stored bronze tables: (table_name, rows)."""
    lake = run_lake(spark, "silver_build")
    layers.write_table(bronze_orders_of(spark, source_dir), lake.bronze_orders, fmt=lake.fmt)
    layers.write_table(bronze_events_of(spark, source_dir, lake.tz), lake.bronze_events,
                       fmt=lake.fmt)
    return layers.build_silver(spark, lake)


def refresh_end_to_end(spark: SparkSession, source_dir: str,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Landing files through bronze, silver and gold; returns the stored fact."""
    lake = run_lake(spark, "refresh")
    land_feeds(spark, source_dir, lake)
    return layers.refresh(spark, lake, as_of, database="lake")


def fact_snapshot_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact for two run dates; only the later run stays."""
    lake = run_lake(spark, "fact_snapshot")
    events = silver_events_of(spark, source_dir)
    orders = silver_orders_of(spark, source_dir)
    layers.publish_fact(spark, lake, conversion_fact(events, orders, dt.date(2024, 6, 10)))
    return layers.publish_fact(spark, lake, conversion_fact(events, orders, dt.date(2024, 6, 11)))


def register_tables(spark: SparkSession, source_dir: str,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the lake, then register every layer by name and count it."""
    lake = run_lake(spark, "register")
    land_feeds(spark, source_dir, lake)
    layers.refresh(spark, lake, as_of, database=None)
    return layers.register_lake(spark, lake, "lake")


# -- reports over cleaned feeds ---------------------------------------------

def _events(spark, source_dir):
    return silver_events_of(spark, source_dir)


def _orders(spark, source_dir):
    return silver_orders_of(spark, source_dir)


def sorted_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` typed orders by date, numeric id, then all columns."""
    typed = bronze_orders_of(spark, source_dir)
    id_text = F.regexp_replace("order_id", r"^\s+|\s+$", "")
    numeric = F.when(id_text.rlike(r"^[0-9]+$"), id_text.try_cast("decimal(38,0)"))
    order = [F.col("order_date").asc_nulls_last(), numeric.asc_nulls_last(),
             F.col("order_id").asc_nulls_last(), F.col("customer_id").asc_nulls_last(),
             F.col("sales_channel").asc_nulls_last(), F.col("total_amount").asc_nulls_last()]
    top = typed.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *typed.columns)


def visits_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.visits_per_day(_events(spark, source_dir))


def distinct_visitors_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.distinct_visitors_daily(_events(spark, source_dir))


def approx_distinct_visitors_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.approx_distinct_visitors_daily(_events(spark, source_dir))


def hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.hourly_traffic(_events(spark, source_dir))


def top_pages_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.top_pages_daily(_events(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.top_products(_events(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.approx_top_products(_events(spark, source_dir))


def checkout_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.checkout_funnel_daily(_events(spark, source_dir))


def sessionize_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.sessionize_events(_events(spark, source_dir))


def search_term_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.search_term_performance(_events(spark, source_dir))


def session_conversion_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.session_conversion_segments(_events(spark, source_dir))


def page_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.page_transition_counts(_events(spark, source_dir))


def page_rank_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.page_rank_pages(_events(spark, source_dir))


def product_co_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.product_co_views(_events(spark, source_dir))


def identity_stitching(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.identity_stitching(_events(spark, source_dir))


def bot_traffic_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.bot_traffic_detection(_events(spark, source_dir))


def traffic_anomaly_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.traffic_anomaly_daily(_events(spark, source_dir))


def new_vs_returning_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.new_vs_returning_visitors(_events(spark, source_dir))


def channel_device_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.channel_device_pivot(_events(spark, source_dir))


def daily_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.daily_order_totals(_orders(spark, source_dir), _events(spark, source_dir))


def revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.revenue_running_total(
        customers.daily_order_totals(_orders(spark, source_dir), _events(spark, source_dir)))


def rolling_conversion_7d(spark: SparkSession, source_dir: str,
                          as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    fact = conversion_fact(_events(spark, source_dir), _orders(spark, source_dir), as_of)
    return customers.rolling_conversion_7d(fact)


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.order_value_quantiles(_orders(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.approx_order_value_quantiles(_orders(spark, source_dir))


def channel_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.channel_revenue_rollup(_orders(spark, source_dir))


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_order_history(_orders(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_retention(_orders(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str,
                 as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_rfm(_orders(spark, source_dir), as_of)


def daily_conversion_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.daily_conversion_by_channel(_events(spark, source_dir),
                                                 _orders(spark, source_dir))


def buyer_conversion_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.buyer_conversion_daily(_events(spark, source_dir), _orders(spark, source_dir))


def last_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.last_touch_attribution(_orders(spark, source_dir), _events(spark, source_dir))


def first_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.first_touch_attribution(_orders(spark, source_dir),
                                             _events(spark, source_dir))


def visit_to_order_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.visit_to_order_lag(_orders(spark, source_dir), _events(spark, source_dir))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.abandoned_carts(_orders(spark, source_dir), _events(spark, source_dir))


def fact_reconciliation(spark: SparkSession, source_dir: str,
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    events, orders = _events(spark, source_dir), _orders(spark, source_dir)
    return customers.fact_reconciliation(events, orders, conversion_fact(events, orders, as_of))


# -- feed quality and delivery ----------------------------------------------

def data_quality_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.data_quality_orders(bronze_orders_of(spark, source_dir, keep_text=True))


def data_quality_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.data_quality_events(event_lines(spark, source_dir))


def orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine failing typed orders; valid rows go on to silver orders."""
    lake = run_lake(spark, "orders_quarantine")
    typed = bronze_orders_of(spark, source_dir, keep=["file_path", "line_no"], keep_text=True)
    valid, bad = feeds.split_orders(typed)
    layers.write_table(bad, lake.quarantine_orders, fmt=lake.fmt)
    layers.write_table(clean_orders(valid), lake.silver_orders, ["year", "month", "day"], lake.fmt)
    return layers.read_table(spark, lake.quarantine_orders, lake.fmt)


def reject_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rejected event lines by error type; good lines go on to bronze events."""
    lake = run_lake(spark, "reject_quarantine")
    checked = lake.path("landing", "streaming", "events_checked")
    layers.write_table(feeds.checked_lines(event_lines(spark, source_dir)), checked, fmt=lake.fmt)
    lines = layers.read_table(spark, checked, lake.fmt)
    good = lines.filter(F.col("error_type").isNull())
    layers.write_table(typed_events(good, lake.tz), lake.bronze_events, fmt=lake.fmt)
    rejects = lines.filter(F.col("error_type").isNotNull()).select("delivery_file", "line_no", "line", "error_type")
    layers.write_table(rejects, lake.landing_rejects, ["error_type"], lake.fmt)
    # Without a reject no file tells the columns.
    return layers.read_table(spark, lake.landing_rejects, lake.fmt, rejects.schema).select(rejects.columns)


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.schema_drift_report(event_lines(spark, source_dir))


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.delivery_lateness(event_lines(spark, source_dir))


def landing_file_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.landing_file_stats(event_lines(spark, source_dir))


def failed_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.failed_delivery_summary(read_line_table(spark, source_dir, DELIVERY_FAILURES),
                                         event_lines(spark, source_dir))


def failed_delivery_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recover events only found in failed deliveries and append them to bronze."""
    lake = run_lake(spark, "failed_delivery_replay")
    typed = bronze_events_of(spark, source_dir, lake.tz)
    layers.write_table(typed, lake.bronze_events, fmt=lake.fmt)
    bronze = layers.read_bronze_events(spark, lake)
    recovered = feeds.recover_failed_events(
        read_line_table(spark, source_dir, DELIVERY_FAILURES), bronze, lake.tz)
    stored = lake.path("replay", "recovered")
    layers.write_table(recovered, stored, fmt=lake.fmt)
    recovered = layers.read_table(spark, stored, lake.fmt)
    layers.write_table(recovered.select(*bronze.columns), lake.bronze_events, fmt=lake.fmt,
                       mode="append")
    return recovered


# -- incremental maintenance ------------------------------------------------

def _order_drops(spark, source_dir):
    typed = typed_orders(order_lines(spark, source_dir), keep=["file_path", "line_no"])
    return changes.order_drops(typed)


def staged(df: DataFrame, lake: Lake, partition: str) -> DataFrame:
    """``df`` stored by ``partition``, so that each batch reads its own rows only."""
    path = lake.path("staging", partition)
    layers.write_table(df, path, [partition], lake.fmt)
    return layers.read_table(df.sparkSession, path, lake.fmt, df.schema)


def upsert_orders_latest_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every order drop into the current-orders table, run date by run date."""
    lake = run_lake(spark, "upsert_orders")
    return changes.upsert_orders(staged(_order_drops(spark, source_dir), lake, "run_date"), lake.path("current", "orders"))


def order_drop_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.order_drop_changes(_order_drops(spark, source_dir))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.revenue_restatements(_order_drops(spark, source_dir))


def orders_lost_to_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.orders_lost_to_dedup(typed_orders(order_lines(spark, source_dir), keep=["file_path", "line_no"]))


def _arrivals(spark, source_dir, tz=PIPELINE_TZ):
    rows = typed_events(event_lines(spark, source_dir), tz,
                        keep=["arrival_ts", "delivery_file", "line_no"])
    return changes.arrival_batches(rows, tz)


def incremental_events_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge arrival-date batches of events into silver, keeping first arrivals."""
    lake = run_lake(spark, "incremental_events")
    rows = staged(_arrivals(spark, source_dir, lake.tz), lake, "arrival_date")
    return changes.incremental_events_merge(rows, lake.silver_events, lake.tz)


def incremental_daily_conversion(spark: SparkSession, source_dir: str,
                                 as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the fact batch by batch, recomputing only touched event dates."""
    lake = run_lake(spark, "incremental_fact")
    rows = staged(_arrivals(spark, source_dir, lake.tz), lake, "arrival_date")
    return changes.incremental_daily_conversion(rows, _orders(spark, source_dir), lake.silver_events, lake.gold_fact,
                                                as_of, lake.tz)


def late_event_restatement(spark: SparkSession, source_dir: str,
                           cutoff: str = "2024-05-01T03:00:00Z",
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Fact before and after late event files land: the days that changed."""
    lake = run_lake(spark, "late_events")
    lines = event_lines(spark, source_dir)
    early = F.coalesce(F.col("arrival_ts") < parse_instant(F.lit(cutoff), "UTC"), F.lit(False))
    land_feed(order_lines(spark, source_dir), lake)
    land_feed(lines.filter(early), lake)
    before = layers.refresh(spark, lake, as_of, database=None)
    # A reliable checkpoint, not a cache: overwriting the gold path below
    # would refresh a cache that reads it.
    before = before.select("event_date", F.col("daily_visits").alias("visits_before"),
                           F.col("daily_orders").alias("orders_before")).checkpoint()
    land_feed(lines.filter(~early), lake)
    after = layers.refresh(spark, lake, as_of, database=None).select(
        "event_date", F.col("daily_visits").alias("visits_after"),
        F.col("daily_orders").alias("orders_after"))
    both = before.join(after, before["event_date"].eqNullSafe(after["event_date"]), "full")
    out = both.select(F.coalesce(before["event_date"], after["event_date"]).alias("event_date"),
                      F.coalesce("visits_before", F.lit(0)).cast("bigint").alias("visits_before"),
                      F.coalesce("visits_after", F.lit(0)).cast("bigint").alias("visits_after"),
                      F.coalesce("orders_before", F.lit(0)).cast("bigint").alias("orders_before"),
                      F.coalesce("orders_after", F.lit(0)).cast("bigint").alias("orders_after"))
    return out.filter((F.col("visits_before") != F.col("visits_after"))
                      | (F.col("orders_before") != F.col("orders_after")))


# -- landing and streaming --------------------------------------------------

def land_orders_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every order drop into its run-date folder, land each run date again, and
    read the tree back as lines."""
    lake = run_lake(spark, "land_orders")
    lines = order_lines(spark, source_dir)
    make_folders(lake.landing_orders)
    for _ in range(2):  # the second time, each run date's files replace themselves
        land_order_drops(lines, lake.root)
    return read_landed_lines(spark, lake.root)


def land_events_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land typed events as JSON lines by local arrival date and read them back."""
    lake = run_lake(spark, "land_events")
    typed = bronze_events_of(spark, source_dir, lake.tz, keep=["arrival_ts"])
    write_events_json(typed, lake.landing_events, lake.tz)
    return read_landed_events(spark, lake.landing_events, lake.tz)


def buffered_event_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the event feed in files of at most 60 seconds of arrivals and 5 MB."""
    lake = run_lake(spark, "buffered_landing")
    return land_buffered(event_lines(spark, source_dir), lake.landing_events, lake.tz)


def _land_events_before(spark, source_dir, lake, cutoff: str | None, after: bool = False):
    lines = event_lines(spark, source_dir)
    if cutoff is not None:
        edge = parse_instant(F.lit(cutoff), "UTC")
        lines = lines.filter(F.col("arrival_ts") >= edge if after else F.col("arrival_ts") < edge)
    return land_feed(lines, lake, time_col="arrival_ts")


def stream_resume(spark: SparkSession, source_dir: str,
                  cutoff: str = "2024-04-15T00:00:00Z") -> DataFrame:
    """Ingest early files, stop, land the rest and resume twice with one checkpoint."""
    lake = run_lake(spark, "stream_resume")
    _land_events_before(spark, source_dir, lake, cutoff)
    layers.load_bronze_events(spark, lake)
    _land_events_before(spark, source_dir, lake, cutoff, after=True)
    layers.load_bronze_events(spark, lake)
    return layers.load_bronze_events(spark, lake)


def stream_schema_merge(spark: SparkSession, source_dir: str,
                        cutoff: str = "2024-04-15T03:00:00Z") -> DataFrame:
    """Ingest early files with six fields, later files with referrer and
    app_version added; earlier rows read NULL in the new columns."""
    lake = run_lake(spark, "schema_merge")
    _land_events_before(spark, source_dir, lake, cutoff)
    layers.load_bronze_events(spark, lake)
    _land_events_before(spark, source_dir, lake, cutoff, after=True)
    ingest_events(spark, lake.landing_events, lake.bronze_events, lake.checkpoint("bronze_events"),
                  lake.tz, WIDENED_EVENT_JSON_SCHEMA, lake.fmt)
    merged = layers.read_bronze_events(spark, lake, widened=True)
    return merged.select(*EVENT_FIELDS, *WIDENED_EVENT_FIELDS)


def _landed_events(spark, source_dir, name):
    lake = run_lake(spark, name)
    _land_events_before(spark, source_dir, lake, None)
    return lake


def stream_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _landed_events(spark, source_dir, "stream_hourly")
    return reports.stream_hourly_counts(spark, lake.landing_events, lake.path("streams"), lake.tz)


def stream_daily_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _landed_events(spark, source_dir, "stream_daily")
    return reports.stream_daily_visits(spark, lake.landing_events, lake.path("streams"), lake.tz)


def stream_session_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _landed_events(spark, source_dir, "stream_sessions")
    return reports.stream_session_windows(spark, lake.landing_events, lake.path("streams"),
                                          lake.tz)


def stream_watermark_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _landed_events(spark, source_dir, "stream_watermark")
    out = lake.path("streams", "deduplicated")
    reports.stream_watermark_dedup(spark, lake.landing_events, out,
                                   lake.checkpoint("watermark_dedup"), lake.tz)
    return layers.read_table(spark, out, lake.fmt, TYPED_EVENT_SCHEMA)


# -- models -----------------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_segments(_orders(spark, source_dir))


def daily_orders_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.daily_orders_forecast(_orders(spark, source_dir), _events(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.product_recommendations(_events(spark, source_dir))


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.markov_channel_attribution(_orders(spark, source_dir),
                                                  _events(spark, source_dir))


def conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.conversion_propensity(_orders(spark, source_dir), _events(spark, source_dir))


def event_sample_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.event_sample_by_day(_events(spark, source_dir))

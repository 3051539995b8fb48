"""Landing, rejects and refreshes of feeds that are partly empty or clean."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import jobs, traffic
from shoplake.sources.files import land, read_text_tree

ORDER = "landing/batch/orders/2024-05-01/orders-1.csv"


def feeds_in(spark, folder, sample_dir, **replaced):
    """A folder with the sample's line tables, some of them replaced."""
    for name in ("order_lines", "event_lines", "delivery_failures"):
        table = spark.read.parquet(os.path.join(sample_dir, f"{name}.parquet"))
        replaced.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_landed_lines_keep_their_numbers(spark, workdir):
    rows = [(ORDER, i + 1, line) for i, line in enumerate(["id,date", "1,x", "", "2,y", ""])]
    land(spark.createDataFrame(rows, "file_path string, line_no int, line string"), workdir)
    assert sorted(map(tuple, read_text_tree(spark, workdir).collect())) == rows


def test_line_numbers_go_on_over_the_splits_of_a_file(spark, workdir):
    rows = [(ORDER, i + 1, f"line {i}") for i in range(2000)]
    land(spark.createDataFrame(rows, "file_path string, line_no int, line string"), workdir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(f"{workdir}/{ORDER}").rdd.getNumPartitions() > 1
        assert sorted(map(tuple, read_text_tree(spark, workdir).collect())) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_landed_order_drops_equal_the_feed(spark, sample_dir):
    want = jobs.order_lines(spark, sample_dir).select("file_path", "line_no", "line").distinct()
    got = jobs.land_orders_csv(spark, sample_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("name", ["event_lines", "order_lines"])
def test_refresh_with_an_empty_feed(spark, workdir, sample_dir, name):
    fact = jobs.refresh_end_to_end(spark, feeds_in(spark, workdir, sample_dir, **{name: lambda t: t.limit(0)}))
    if name == "event_lines":
        assert fact.count() == 0
    else:
        assert fact.count() > 0
        assert fact.filter("daily_orders <> 0 OR daily_revenue <> 0 OR daily_conversion_rate <> 0").count() == 0


def test_a_clean_feed_has_no_rejects(spark, workdir, sample_dir):
    clean = feeds_in(spark, workdir, sample_dir, event_lines=lambda t: t.filter(
        F.get_json_object("line", "$.event_time").startswith("2024-05-02T10")))
    got = jobs.reject_quarantine(spark, clean)
    assert got.columns == ["delivery_file", "line_no", "line", "error_type"] and got.count() == 0


def test_automated_accounts_count_timed_events_only(spark):
    rows = [(1, f"2024-05-01 10:00:{i:02d}") for i in range(25)] + [(1, None), (2, "2024-05-01 10:00:00")]
    events = spark.createDataFrame(rows, "customer_id int, t string").select(
        "customer_id", F.to_timestamp("t").alias("event_time"))
    got = [tuple(r) for r in traffic.bot_traffic_detection(events).collect()]
    assert got == [(1, 25, 25 / 27, 25)]

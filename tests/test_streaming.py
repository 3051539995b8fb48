"""Streaming reports on the landed sample equal their batch counterparts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.plans import jobs, traffic
from shoplake.plans.traffic import hourly_window_start


def _set(rows):
    return sorted(map(str, rows))


@pytest.fixture(scope="module")
def bronze(spark, sample_dir):
    return jobs.bronze_events_of(spark, sample_dir).cache()


def test_stream_hourly_counts(spark, sample_dir, bronze):
    got = jobs.stream_hourly_counts(spark, sample_dir)
    want = (bronze.filter(F.col("event_time").isNotNull())
            .groupBy(hourly_window_start("event_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer_id").alias("visitors")))
    assert _set(got.select("window_start", "events", "visitors").collect()) == \
        _set(want.collect())


def test_stream_daily_visits(spark, sample_dir):
    got = jobs.stream_daily_visits(spark, sample_dir)
    silver = jobs.silver_events_of(spark, sample_dir)
    want = silver.groupBy("event_date").agg(F.count(F.lit(1)).alias("visits"),
                                            F.countDistinct("session_id").alias("sessions"))
    assert _set(got.collect()) == _set(want.collect())


def test_stream_session_windows(spark, sample_dir):
    got = jobs.stream_session_windows(spark, sample_dir)
    batch = traffic.sessionize_events(jobs.silver_events_of(spark, sample_dir))
    want = batch.select("customer_id", "session_start",
                        (F.col("session_end") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
                        "events")
    assert _set(got.collect()) == _set(want.collect())


def test_stream_resume_equals_single_run(spark, sample_dir, bronze):
    got = jobs.stream_resume(spark, sample_dir)
    assert _set(got.collect()) == _set(bronze.collect())


def test_stream_schema_merge(spark, sample_dir, bronze):
    got = jobs.stream_schema_merge(spark, sample_dir)
    six = [c for c in got.columns if c not in ("referrer", "app_version")]
    assert _set(got.select(*six).collect()) == _set(bronze.collect())
    assert got.filter(F.col("referrer").isNotNull()).count() > 0

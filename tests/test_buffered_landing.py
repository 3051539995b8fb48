"""Delivery files bounded by time and size.  All records are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoplake.plans import jobs
from shoplake.sources.landing import delivery_buffers, land_buffered

LIMIT = 1000
SCHEMA = "line string, arrival_ts timestamp, delivery_file string, line_no int"


def records(spark, n=4000):
    """Most arrivals fall in one busy minute; some records are empty, repeated or over the limit."""
    rng, start, rows = random.Random(1), dt.datetime(2024, 5, 1, 2, 58), []
    for i in range(n):
        seconds = 60 + rng.random() * 60 if i % 3 else rng.random() * 600
        size = rng.choice([0, 5, 80, 300, 499, 500, 999, 1000, 3000])
        rows.append(("é" * (size // 2), start + dt.timedelta(seconds=seconds), f"file {i % 7}", i // 2))
    return spark.createDataFrame(rows + rows[:50], SCHEMA)


def test_both_bounds_hold_in_every_file(spark):
    rows = delivery_buffers(records(spark), max_bytes=LIMIT).collect()
    files, minutes, total = {}, {}, {}
    for r in rows:
        files.setdefault(r["file_path"], []).append(r)
        day = r["file_path"].split("/")[0]
        minutes.setdefault(day, set()).add(r["arrival_ts"].replace(second=0, microsecond=0))
        total[day] = total.get(day, 0) + r["size"]
    for held in files.values():
        times = [r["arrival_ts"] for r in held]
        assert (max(times) - min(times)).total_seconds() <= 60
        assert len(held) == 1 or sum(r["size"] for r in held) <= LIMIT
    for day in total:
        assert sum(f.startswith(day) for f in files) <= len(minutes[day]) + 2 * -(-total[day] // LIMIT)
    assert len(total) == 2 and len(rows) == 4050


def test_landed_records_are_unchanged(spark, workdir):
    rows = records(spark)
    report = {str(r["arrival_date"]): r for r in land_buffered(rows, workdir, max_bytes=LIMIT).collect()}
    landed = spark.read.option("recursiveFileLookup", True).text(workdir)
    assert sorted(r[0] for r in landed.collect()) == sorted(r[0] for r in rows.select("line").collect())
    assert sum(r["records"] for r in report.values()) == 4050
    assert sum(r["bytes"] for r in report.values()) == rows.agg(F.sum(F.octet_length("line") + 1)).first()[0]
    assert all(r["largest_file_bytes"] == 3001 and r["longest_span_seconds"] <= 60 for r in report.values())


def test_the_whole_feed_is_landed(spark, sample_dir):
    got = jobs.buffered_event_landing(spark, sample_dir).agg(F.sum("records"), F.max("largest_file_bytes")).first()
    assert got[0] == jobs.event_lines(spark, sample_dir).count() and got[1] <= 5 * 2 ** 20

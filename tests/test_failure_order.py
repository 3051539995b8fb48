"""Failure order of the layer jobs (rows made up for the test)."""

import pytest

from shoplake.config import Lake
from shoplake.plans import layers
from shoplake.sources.files import land

EVENT = ('{"event_time":"2024-03-01T10:00:00","customer_id":1,"page":"/home",'
         '"channel":"paid","device":"mobile","session_id":"s1"}')


def _lines(spark, files):
    rows = [(p, i + 1, l) for p, text in files.items() for i, l in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_bronze_loads_events_when_orders_fail(spark, workdir):
    lake = Lake(root=workdir)  # no orders were ever landed: the orders load fails
    land(_lines(spark, {"landing/streaming/events/2024-03-02/a.json": EVENT}), lake.root)
    with pytest.raises(Exception):
        layers.build_bronze(spark, lake)
    assert layers.read_bronze_events(spark, lake).count() == 1


def test_silver_stops_at_orders_failure(spark, workdir, monkeypatch):
    lake = Lake(root=workdir)
    land(_lines(spark, {"landing/streaming/events/2024-03-02/a.json": EVENT}), lake.root)
    layers.load_bronze_events(spark, lake)

    def broken(*args, **kwargs):
        raise RuntimeError("orders rebuild failed")

    monkeypatch.setattr(layers, "build_silver_orders", broken)
    with pytest.raises(RuntimeError):
        layers.build_silver(spark, lake)
    assert layers.read_silver_events(spark, lake).count() == 0

"""The edge-case landing files through bronze, silver and gold.

All rows here are made up for the test.
"""

import datetime as dt

import pytest

from shoplake.config import Lake
from shoplake.plans import layers
from shoplake.sources.files import land

ORDERS_A = """order_id,order_date,customer_id,sales_channel,total_amount
1,2024-03-01,100,organic,100.00
2,2024-03-01,101,paid,50.50
3,2024-03-02,102,email,abc
4,2024-03-02,103,social,30.00
5,2024-03-05,104,paid,600.00
6,2024-02-30,105,email,40.00
7,2024-03-04,106,social,"""

ORDERS_B = """a,b,c,d,e
1,2024-03-01,100,organic,100.00
2,2024-03-03,101,paid,99.00
01,2024-03-02,107,paid,60.00
,2024-03-05,108,email,10.00
,2024-03-05,109,email,20.00"""

EVENTS = """{"event_time":"2024-03-01T10:00:00","customer_id":100,"page":"/home","channel":"organic","device":"desktop","session_id":"sess-100001"}
{"event_time":"2024-03-01T10:00:00","customer_id":100,"page":"/home","channel":"paid","device":"mobile","session_id":"sess-100001"}
{"event_time":"2024-03-01T23:30:00","customer_id":101,"page":"/cart","channel":"paid","device":"mobile","session_id":"sess-100002"}
{"event_time":"2024-03-02T01:30:00Z","customer_id":102,"page":"/home","channel":"email","device":"mobile","session_id":"sess-100003"}
{"event_time":"2024-03-02T00:30:00","customer_id":"103","page":"/search","channel":"social","device":"desktop","session_id":"sess-100004"}
{"event_time":"2024-03-02T09:00:00","customer_id":104,"page":"/checkout","channel":"paid","device":"mobile","session_id":"sess-100005","extra":1}
{"event_time":"2024-03-03T12:00:00.000001","customer_id":105,"page":"/home","channel":"email","device":"mobile","session_id":"sess-100006"}
{"event_time":"2024-03-03T12:00:00.000002","customer_id":105,"page":"/home","channel":"email","device":"mobile","session_id":"sess-100006"}
{"event_time":"2024-03-04T08:00:00","customer_id":106,"page":"/home","channel":"social","device":"desktop","session_id":"sess-100007"}
{"event_time":"bad","customer_id":107,"page":"/home","channel":"paid","device":"desktop","session_id":"sess-100008"}
{broken"""

LATE = """{"event_time":"2024-03-01T10:00:00","customer_id":100,"page":"/home","channel":"organic","device":"desktop","session_id":"sess-100001"}
{"event_time":"2024-03-05T11:00:00","customer_id":110,"page":"/home","channel":"paid","device":"mobile","session_id":"sess-100009"}"""


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, text in files.items()
            for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def _lake(spark, workdir, orders=True, events=True):
    lake = Lake(root=workdir)
    files = {}
    if orders:
        files["landing/batch/orders/2024-03-05/a.csv"] = ORDERS_A
        files["landing/batch/orders/2024-03-06/retry/b.csv"] = ORDERS_B
        files["landing/batch/orders/2024-03-06/notes.txt"] = "not an export"
    if events:
        files["landing/streaming/events/2024-03-06/a.json"] = EVENTS
        files["landing/streaming/events/2024-03-06/notes.txt"] = "not events"
    land(_lines(spark, files), lake.root)
    for folder in (lake.landing_orders, lake.landing_events):
        land(_lines(spark, {"keep/.keep.txt": ""}), folder)
    return lake


def _fact(df):
    return {r["event_date"]: (r["daily_visits"], r["daily_orders"], round(r["daily_revenue"], 6),
                              round(r["avg_order_value"], 6), round(r["daily_conversion_rate"], 9),
                              round(r["overall_conversion_rate"], 9), r["inserted_at"])
            for r in df.collect()}


AS_OF = dt.date(2024, 3, 6)


def test_golden_refresh(spark, workdir):
    lake = _lake(spark, workdir)
    fact = _fact(layers.refresh(spark, lake, AS_OF, database=None))
    assert layers.read_bronze_orders(spark, lake).count() == 12
    assert layers.read_bronze_events(spark, lake).count() == 11
    assert layers.read_silver_orders(spark, lake).count() == 9
    assert layers.read_silver_events(spark, lake).count() == 10
    d = dt.date
    assert fact == {
        d(2024, 3, 1): (3, 2, 150.5, 75.25, round(2 / 3, 9), 0.6, AS_OF),
        d(2024, 3, 2): (2, 3, 90.0, 30.0, 1.5, 0.6, AS_OF),
        d(2024, 3, 3): (2, 0, 0.0, 0.0, 0.0, 0.6, AS_OF),
        d(2024, 3, 4): (1, 1, 0.0, 0.0, 1.0, 0.6, AS_OF),
        None: (2, 0, 0.0, 0.0, 0.0, 0.6, AS_OF),
    }
    silver = {r["order_id"]: r for r in layers.read_silver_orders(spark, lake).collect()}
    assert silver["2"]["order_date"] == d(2024, 3, 1)
    assert silver[None]["customer_id"] == "108"
    dup = [r for r in layers.read_silver_events(spark, lake).collect()
           if r["session_id"] == "sess-100001"]
    assert [r["channel"] for r in dup] == ["organic"]

    # A rerun with no new files changes nothing.
    assert _fact(layers.refresh(spark, lake, AS_OF, database=None)) == fact

    # A late file with a resent event and a new day restates the fact.
    land(_lines(spark, {"landing/streaming/events/2024-03-07/b.json": LATE}), lake.root)
    later = _fact(layers.refresh(spark, lake, dt.date(2024, 3, 7), database=None))
    assert layers.read_bronze_events(spark, lake).count() == 13
    assert layers.read_silver_events(spark, lake).count() == 11
    assert later[d(2024, 3, 5)][:3] == (1, 2, 610.0)
    assert later[d(2024, 3, 1)][5] == round(8 / 11, 9)
    assert {v[6] for v in later.values()} == {dt.date(2024, 3, 7)}


@pytest.mark.parametrize("orders,events,rows", [(True, False, 0), (False, True, 5)])
def test_empty_feeds(spark, workdir, orders, events, rows):
    lake = _lake(spark, workdir, orders=orders, events=events)
    fact = layers.refresh(spark, lake, AS_OF, database=None).collect()
    assert len(fact) == rows
    assert all(r["daily_orders"] == 0 and r["overall_conversion_rate"] == 0.0 for r in fact)


def test_register_tables(spark, workdir):
    lake = _lake(spark, workdir)
    layers.refresh(spark, lake, AS_OF, database=None)
    counts = {r["table_name"]: r["rows"] for r in layers.register_lake(spark, lake, "golden").collect()}
    assert counts == {"golden.bronze_orders": 12, "golden.bronze_events": 11,
                      "golden.silver_orders": 9, "golden.silver_events": 10,
                      "golden.daily_conversion": 5}

"""Reports and loaders on the smallest landed sample: laws and cross-checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.config import run_lake
from shoplake.plans import customers, jobs, layers, traffic
from shoplake.sources.files import land


@pytest.fixture(scope="module")
def silver(spark, sample_dir):
    events = jobs.silver_events_of(spark, sample_dir).cache()
    orders = jobs.silver_orders_of(spark, sample_dir).cache()
    return events, orders


def test_csv_reader_matches_line_typing(spark, sample_dir):
    lake = run_lake(spark, "csv_check")
    lines = jobs.order_lines(spark, sample_dir)
    land(lines, lake.root)
    from_files = layers.load_bronze_orders(spark, lake)
    in_place = jobs.typed_orders_of(spark, sample_dir)
    distinct_lines = jobs.typed_orders(lines.dropDuplicates(["file_path", "line_no"]))
    assert sorted(map(str, from_files.collect())) == sorted(map(str, distinct_lines.collect()))
    assert in_place.count() >= from_files.count()


def test_json_stream_matches_line_typing(spark, sample_dir):
    lake = run_lake(spark, "json_check")
    lines = jobs.event_lines(spark, sample_dir)
    land(lines, lake.root, path_col="delivery_file")
    streamed = layers.load_bronze_events(spark, lake)
    typed = jobs.typed_events(lines.dropDuplicates(["delivery_file", "line_no"]))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, typed.collect()))
    # A rerun with the same checkpoint and no new files adds nothing.
    assert layers.load_bronze_events(spark, lake).count() == streamed.count()


def test_sessions_and_funnel_consistent(spark, silver):
    events, _ = silver
    sessions = traffic.sessionize_events(events)
    timed = events.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    assert sessions.agg(F.sum("events")).first()[0] == timed.count()
    seg = traffic.session_conversion_segments(events).agg(F.sum("sessions")).first()[0]
    assert seg == sessions.count()
    funnel = traffic.checkout_funnel_daily(events).collect()
    assert all(r["sessions"] >= r["product_sessions"] >= r["cart_sessions"]
               >= r["checkout_sessions"] for r in funnel)


def test_quantiles_exact_and_approx(spark, silver):
    _, orders = silver
    exact = {r["month"]: r for r in customers.order_value_quantiles(orders).collect()}
    approx = {r["month"]: r for r in customers.approx_order_value_quantiles(orders).collect()}
    priced = (orders.filter(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
              .select(F.trunc("order_date", "month").alias("m"), "total_amount").collect())
    by_month = {}
    for r in priced:
        by_month.setdefault(r["m"], []).append(r["total_amount"])
    for m, amounts in by_month.items():
        amounts.sort()
        n = len(amounts)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            k = next(i for i in range(1, n + 1) if i >= p * n - 1e-9)
            assert exact[m][name] == amounts[k - 1]
            lo = sum(1 for a in amounts if a < approx[m][name]) + 1
            hi = sum(1 for a in amounts if a <= approx[m][name])
            assert lo - 0.01 * n <= k <= hi + 0.01 * n
        assert exact[m]["orders"] == approx[m]["orders"] == n


def test_top_products_and_heavy_hitters(spark, silver):
    events, _ = silver
    views = traffic.product_views(events)
    total = views.count()
    exact = {r["product_id"]: r["n"] for r in
             views.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in traffic.approx_top_products(events).collect():
        assert exact[r["product_id"]] <= r["views_approx"] <= exact[r["product_id"]] + 0.001 * total
        assert exact[r["product_id"]] >= 0.005 * total
    listed = {r["product_id"] for r in traffic.approx_top_products(events).collect()}
    assert all(p in listed for p, n in exact.items() if n >= 0.01 * total)
    top = traffic.top_products(events).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_event_sample_is_seeded_and_proportional(spark, silver):
    events, _ = silver
    a = traffic.event_sample_by_day(events, seed=1)
    b = traffic.event_sample_by_day(events, seed=1)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    per_day = {r["event_date"]: r["n"] for r in
               events.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r["event_date"]: r["n"] for r in
            a.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    for day, n in per_day.items():
        k = kept.get(day, 0)
        assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2


def test_late_files_restate_earlier_days(spark, sample_dir):
    rows = jobs.late_event_restatement(spark, sample_dir).collect()
    assert rows
    assert all(r["visits_after"] >= r["visits_before"] for r in rows)
    assert any(r["visits_before"] > 0 and r["visits_after"] > r["visits_before"] for r in rows)


def test_late_files_land_without_the_earlier_ones(spark, workdir, monkeypatch):
    """Two made-up events of one day, one of which arrives after the cutoff: each file is written once."""
    events = [(f"landing/streaming/events/{day}/{day}.json", f"{day}T12:00:00Z", 1,
               f'{{"event_time":"2024-04-30T0{hour}:00:00","customer_id":1,"page":"/home"}}')
              for hour, day in ((8, "2024-04-30"), (9, "2024-05-02"))]
    spark.createDataFrame(events, "delivery_file string, arrival string, line_no int, line string").selectExpr(
        "delivery_file", "to_timestamp(arrival) AS arrival_ts", "line_no", "line").write.parquet(f"{workdir}/event_lines.parquet")
    orders = [("landing/batch/orders/2024-05-01/a.csv", n, line) for n, line in enumerate(("a,b,c,d,e", "1,2024-04-30,1,paid,5.0"), 1)]
    spark.createDataFrame(orders, "file_path string, line_no int, line string").write.parquet(f"{workdir}/order_lines.parquet")
    landed, land = [], jobs.land_feed

    def recorded(lines, lake, **kwargs):
        landed.append(lines.count())
        return land(lines, lake, **kwargs)

    monkeypatch.setattr(jobs, "land_feed", recorded)
    rows = jobs.late_event_restatement(spark, workdir).collect()
    assert [(str(r["event_date"]), r["visits_before"], r["visits_after"]) for r in rows] == [("2024-04-30", 1, 2)]
    assert landed == [2, 1, 1]

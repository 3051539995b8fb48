"""Jobs on a lake that persists between runs."""

from pyspark.sql import functions as F

from shoplake.config import run_lake
from shoplake.plans import jobs, layers
from shoplake.sources.landing import land_feed


def rows(df):
    return sorted(map(str, df.collect()))


def test_compaction_keeps_rows_and_the_stream(spark, sample_dir):
    lake, lines = run_lake(spark, "test_compaction"), jobs.event_lines(spark, sample_dir)
    early = F.col("arrival_ts") < "2024-04-15"
    land_feed(lines.filter(early), lake)
    before = layers.load_bronze_events(spark, lake)
    files, want = before.inputFiles(), rows(before)
    layers.compact_bronze_events(spark, lake)
    after = layers.read_bronze_events(spark, lake)
    assert len(after.inputFiles()) < len(files) and rows(after) == want
    land_feed(lines.filter(~early), lake)
    every = rows(jobs.bronze_events_of(spark, sample_dir))
    assert rows(layers.load_bronze_events(spark, lake)) == every  # unseen files only
    layers.compact_bronze_events(spark, lake)
    assert rows(layers.read_bronze_events(spark, lake)) == every


def test_a_run_changes_its_own_layer_only(spark, sample_dir):
    got = jobs.single_layer_runs(spark, sample_dir).orderBy("run").collect()
    own = {"bronze": ("bronze_orders", "bronze_events"), "silver": ("silver_orders", "silver_events"), "gold": ("fact_visits", "fact_orders")}
    for last, now in zip(got, got[1:]):
        assert all(last[c] == now[c] for layer, columns in own.items() for c in columns if layer != now["layer"])
    assert got[4]["fact_visits"] == got[2]["fact_visits"] > 0 and got[6]["fact_visits"] == got[5]["silver_events"] > got[1]["silver_events"]
    fact = jobs.daily_conversion(spark, sample_dir).agg(F.sum("daily_visits"), F.sum("daily_orders")).first()
    assert (got[6]["fact_visits"], got[6]["fact_orders"]) == tuple(fact)

"""Operators against brute-force versions on small made-up inputs."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from shoplake.operators.dedup import deduplicate
from shoplake.operators.graph import connected_components, pagerank
from shoplake.operators.ordered import peak_in_window, previous_row, session_starts
from shoplake.operators.ranking import rows_below

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice([1, 1, 1, 1, 2, 3])  # key 1 is hot
        t = BASE + dt.timedelta(seconds=rnd.choice([0, 1, 59, 60, 61, 600, 1800, 1801])
                                * rnd.randint(0, 40))
        rows.append((key, t, rnd.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "k int, t timestamp, v string"), rows


def test_deduplicate_survivor_and_laws(spark):
    rows = [(None, "b", 1), (None, None, 2), ("x", None, 3), ("x", "a", 4), ("x", "a", 0)]
    df = spark.createDataFrame(rows, "k string, p string, q int")
    out = {r["k"]: (r["p"], r["q"]) for r in deduplicate(df, ["k"], ["p"]).collect()}
    assert out == {None: ("b", 1), "x": ("a", 0)}
    once = deduplicate(df, ["k"], ["p"])
    assert sorted(map(str, deduplicate(once, ["k"], ["p"]).collect())) == sorted(map(str, once.collect()))
    spread = deduplicate(df.repartition(3), ["k"], ["p"])
    assert sorted(map(str, spread.collect())) == sorted(map(str, once.collect()))


def test_previous_row_matches_sorting(spark):
    df, rows = _events(spark)
    got = previous_row(df, ["k"], "t", ["v"], ["t", "v"], bucket_seconds=120).collect()
    by_key = defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    want = defaultdict(lambda: 0)
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0], x[1] is None, x[1] or ""))
        for prev, cur in zip([None] + items[:-1], items):
            want[(k, cur, prev)] += 1
    have = defaultdict(lambda: 0)
    for r in got:
        prev = None if r["prev_t"] is None else (r["prev_t"], r["prev_v"])
        have[(r["k"], (r["t"], r["v"]), prev)] += 1
    assert dict(have) == dict(want)


def test_session_starts_match_brute_force(spark):
    df, rows = _events(spark)
    got = session_starts(df, ["k"], "t", 1800, bucket_seconds=300).collect()
    by_key = defaultdict(list)
    for k, t, _ in rows:
        by_key[k].append(t)
    want = defaultdict(int)
    for k, ts in by_key.items():
        ts.sort()
        start = None
        prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > 1800:
                start = t
            want[(k, t, start)] += 1
            prev = t
    have = defaultdict(int)
    for r in got:
        have[(r["k"], r["t"], r["session_start"])] += 1
    assert dict(have) == dict(want)


def test_peak_in_window_matches_brute_force(spark):
    df, rows = _events(spark)
    got = {r["k"]: r["peak"] for r in peak_in_window(df, ["k"], "t", 60).collect()}
    by_key = defaultdict(list)
    for k, t, _ in rows:
        by_key[k].append(t)
    for k, ts in by_key.items():
        best = max(sum(1 for u in ts if t <= u < t + dt.timedelta(seconds=60)) for t in ts)
        assert got[k] == best


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (5, 4), (7, 7), (9, 8), (8, 6)]
    df = spark.createDataFrame(edges, "src int, dst int")
    nodes = spark.createDataFrame([(i,) for i in range(1, 11)], "node int")
    got = {r["node"]: r["component"] for r in connected_components(df, nodes).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 8: 6, 9: 6, 7: 7, 10: 10}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    nodes = spark.createDataFrame([("e",)], "node string")
    got = {r["node"]: r["rank"] for r in pagerank(df, nodes=nodes).collect()}
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    m = np.zeros((5, 5))
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(5, 0.2)
    for _ in range(1000):
        sink = sum(r[idx[n]] for n in names if n not in out)
        r = 0.15 / 5 + 0.85 * (m @ r + sink / 5)
    for n in names:
        assert abs(got[n] - r[idx[n]]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_rows_below(spark):
    vals = [5, 1, 1, 3, 9, 9, 9, 2]
    df = spark.createDataFrame([(v,) for v in vals], "x int")
    got = {r["value"]: (r["n"], r["below"]) for r in rows_below(df, "x", partitions=3).collect()}
    for v in set(vals):
        assert got[v] == (vals.count(v), sum(1 for u in vals if u < v))

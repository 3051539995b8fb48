"""Vector searches against brute force.  All vectors are made up for the tests."""

import numpy as np
import pytest

from shoplake.llm import vectors
from shoplake.llm.nearest import nearest_neighbours
from shoplake.llm.negatives import hard_negatives

NAN, INF = float("nan"), float("inf")
# Rows that take no part, whatever their number of components.
ODD = [(9001, None, 1), (9002, [], 1), (9003, [NAN, 1.0], 1), (9004, [INF] * 16, 1), (9005, [None] * 16, 1), (None, [1.0] * 16, 1)]


def frame(spark, rows):
    """Vectors with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 5, "extra") for r in rows], "vec_id long, embedding array<double>, label int, id int, vector string").repartition(3)


def made_up(n, dimensions=16, seed=1):
    """Clusters around ten centres; every fifth vector repeats the one before."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((10, dimensions))
    x = centres[rng.integers(0, 10, n)] + 0.4 * rng.standard_normal((n, dimensions))
    x[4::5] = x[3::5][:len(x[4::5])]
    return [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, rng.integers(0, 4, n)))]


def by_score(scores, ids):
    return np.lexsort((ids, -scores))


def test_nearest_neighbours_recall_and_scores(spark):
    rows = made_up(3000)
    zero = [(9006, [0.0] * 16, 1), (9007, [1.0, 0.0], 1), (9008, [2.0, 0.0], 1), (9009, [1e-300, 1e-300], 1)]
    table = frame(spark, rows + ODD + zero)
    got = nearest_neighbours(table, table.filter("vec_id % 20 = 0 OR vec_id IN (9006, 9007)")).collect()
    x, ids = np.array([r[1] for r in rows]), np.arange(len(rows))
    want = {}
    for q in range(0, len(rows), 20):
        scores = x @ x[q] / np.linalg.norm(x, axis=1) / np.linalg.norm(x[q])
        scores[q] = -2
        want |= {(q, i): scores[i] for i in by_score(np.round(scores, 12), ids)[:5]}
    want |= {(9007, 9008): 1.0, (9007, 9009): 0.5 ** 0.5}
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in got}
    assert len(got) == len(want) and len(want.keys() & found.keys()) >= 0.95 * len(want)
    assert all(abs(found[p] - want[p]) < 1e-12 for p in want.keys() & found.keys())
    for query in {r["query_id"] for r in got}:
        mine = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert mine == sorted(mine, key=lambda r: (-r["score"], r["vec_id"]))


@pytest.mark.parametrize("scale", [256, 2 ** 26])
def test_hard_negatives_equal_brute_force(spark, scale):
    """The larger scale gives products beyond those that doubles hold exactly."""
    rows = made_up(1500, seed=2) + [(5000, [0.0] * 16, 2), (5001, [-1.0] * 16, 2), (5002, [3.0, 4.0], 1)]
    table = frame(spark, rows + ODD + [(6000, [1.0] * 16, None)])
    got = hard_negatives(table, table.filter("vec_id % 50 = 0").select("vec_id"), scale=scale).collect()
    rows = [r for r in rows if len(r[1]) == 16]
    x = np.floor(scale * np.array([r[1] for r in rows])).astype(np.int64)
    ids, labels, want = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, ~scores))
        others = [i for i in order if labels[i] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            positive = int(scores[p])
            fits = [i for i in others if 30 * positive <= 100 * int(scores[i]) <= 90 * positive][:10]
            want += [(ids[a], ids[p], r + 1, ids[i], positive, scores[i]) for r, i in enumerate(fits)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 500


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, [])
    assert nearest_neighbours(none, none).count() == 0
    assert hard_negatives(none, none.select("vec_id")).count() == 0


def test_queries_in_several_blocks_find_the_same(spark, monkeypatch):
    table = frame(spark, made_up(400))
    queries = table.filter("vec_id % 10 = 0")
    want = nearest_neighbours(table, queries).collect()
    monkeypatch.setattr(vectors.in_blocks, "__defaults__", (7,))
    assert sorted(nearest_neighbours(table, queries).collect()) == sorted(want)

"""Iterative graph algorithms over DataFrames.

Both algorithms keep the graph distributed: each round is a join of the
current labels or ranks with the edge table and an aggregation.  The loop on
the driver only reads one number per round (how much changed), and lineage
is cut every few rounds with a reliable ``checkpoint()`` in the session's
shared checkpoint folder, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import shared_dir
from .scalars import with_totals

PAIRS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component): the smallest node id of each node's component.

    ``edges`` has columns (src, dst), undirected; ``nodes`` (node) adds isolated
    nodes.  Rounds of large stars and small stars: every node's larger, then its
    smaller neighbours are linked to the smallest of them, until each component is
    one star around its smallest node.  Minima are summed before the shuffle and a
    round never links more pairs than it reads, so one component may hold most nodes.
    A round is spread over one task for each ``PAIRS_PER_TASK`` pairs, so a small graph is not shuffled at all.
    """
    shared_dir(edges.sparkSession)

    def minima(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.filter("u <> v").distinct()

    def one_round(stars: DataFrame, pairs: int) -> DataFrame:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(1 + pairs // PAIRS_PER_TASK)
        large = both.join(minima(both), "u").filter("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = linked(large)
        small = large.join(minima(large), "u")
        return linked(small.select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*"))

    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    stars = linked(edges.filter("src IS NOT NULL AND dst IS NOT NULL").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))).checkpoint()
    before, now = None, state(stars)
    while now != before:
        stars = one_round(stars, now[0]).checkpoint()
        before, now = now, state(stars)
    known = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    if nodes is not None:
        roots = roots.unionByName(nodes.select("node"))
    return (roots.filter("node IS NOT NULL").distinct().join(known, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, rounds_per_check: int = 10,
             nodes: DataFrame | None = None) -> DataFrame:
    """(node, rank) of a weighted directed graph ``edges`` (src, dst, weight).

    rank(v) = (1 - d)/N + d * (sum over in-edges of rank(a) * w(a,v)/out(a)
    + mass of nodes without out-edges / N); ranks sum to 1.  ``nodes`` (node) adds nodes without edges.

    The mass of nodes without out-edges reaches all nodes alike, so it only scales the ranks.  The
    rounds leave it out and the result is scaled to sum to 1: no round needs a total over all nodes.
    Changes shrink by the damping factor each round; rounds go on until a block
    of them changes the ranks by less than ``tol`` a round.  A block is one linear plan, checkpointed at its end.
    """
    shared_dir(edges.sparkSession)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    e = (e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
         .checkpoint())
    ends = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node")))
    if nodes is not None:
        ends = ends.unionByName(nodes.select("node"))
    nodes = ends.distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    base = (1 - damping) / n

    def one_round(r: DataFrame) -> DataFrame:
        flows = r.join(e, r["node"] == e["src"]).select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("flow"))
        own = nodes.select("node", F.lit(0.0).alias("flow"))
        return flows.unionAll(own).groupBy("node").agg((F.lit(base) + F.lit(damping) * F.sum("flow")).alias("rank"))

    ranks, change = nodes.select("node", F.lit(base).alias("rank")), 1.0
    while change >= tol * rounds_per_check:
        previous = ranks.select("node", F.col("rank").alias("old"))
        for _ in range(rounds_per_check):
            ranks = one_round(ranks)
        ranks = ranks.checkpoint()
        change = ranks.join(previous, "node").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
    total = ranks.agg(F.sum("rank").alias("total"))
    return with_totals(ranks, total).select("node", (F.col("rank") / F.col("total")).alias("rank"))

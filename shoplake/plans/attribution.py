"""Markov-chain channel attribution by removal effect.

Each customer's path is the sequence of normalised channels of their visits
in time order, with repeats of the same channel collapsed; it starts in a
'(start)' state and ends in '(conversion)' when the customer has an
attributable order, else in '(null)'.  Transition counts over all paths are
aggregated in Spark (consecutive visits come from the skew-safe
:func:`~shoplake.operators.ordered.previous_row`, so one busy customer does
not land in one task).  The chain then has one state per channel plus three,
a matrix whose size is bounded by the number of channels; its conversion
probability is solved exactly, with and without each channel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import channel_key
from ..operators.ordered import previous_row
from .customers import attributable_orders

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def channel_transitions(orders: DataFrame, events: DataFrame) -> DataFrame:
    """(src, dst, n): transition counts of the customers' channel paths."""
    ev = (events.filter(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
          .select(F.col("customer_id").alias("cid"), "event_time",
                  channel_key("channel").alias("ch")))
    steps = previous_row(ev, ["cid"], "event_time", ["ch"], ["ch"])
    inner = (steps.filter(F.col("prev_ch").isNotNull() & (F.col("prev_ch") != F.col("ch")))
             .select(F.col("prev_ch").alias("src"), F.col("ch").alias("dst")))
    starts = steps.filter(F.col("prev_ch").isNull()).select(F.lit(START).alias("src"),
                                                            F.col("ch").alias("dst"))
    buyers = attributable_orders(orders).select("cid").distinct().withColumn("buyer", F.lit(True))
    last = (ev.groupBy("cid").agg(F.max(F.struct("event_time", F.col("ch"))).alias("l"))
            .join(buyers, "cid", "left")
            .select(F.col("l.ch").alias("src"),
                    F.when(F.col("buyer"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("dst")))
    return (inner.unionByName(starts).unionByName(last)
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def _conversion_probability(states: list[str], counts: dict, removed: str | None) -> float:
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    p = np.zeros((n, n))
    for (src, dst), c in counts.items():
        p[idx[src], idx[dst]] += c
    if removed is not None:
        r = idx[removed]
        p[:, idx[NULL]] += p[:, r]
        p[:, r] = 0.0
        p[r, :] = 0.0
        p[r, idx[NULL]] = 1.0
    for s in (CONVERSION, NULL):
        p[idx[s], :] = 0.0
        p[idx[s], idx[s]] = 1.0
    rows = p.sum(axis=1, keepdims=True)
    p = np.divide(p, rows, out=np.zeros_like(p), where=rows > 0)
    transient = [i for s, i in idx.items() if s not in (CONVERSION, NULL)]
    q = p[np.ix_(transient, transient)]
    b = p[np.ix_(transient, [idx[CONVERSION]])]
    absorbed = np.linalg.solve(np.eye(len(transient)) - q, b)
    return float(absorbed[transient.index(idx[START]), 0])


def markov_channel_attribution(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per channel: removal effect and the share of conversions it earns."""
    spark = events.sparkSession
    counts = {(r["src"], r["dst"]): r["n"] for r in channel_transitions(orders, events).collect()}
    states = sorted({s for pair in counts for s in pair} | {START, CONVERSION, NULL})
    channels = [s for s in states if s not in (START, CONVERSION, NULL)]
    conversions = sum(c for (_, dst), c in counts.items() if dst == CONVERSION)
    base = _conversion_probability(states, counts, None) if channels else 0.0
    effects = {c: (1 - _conversion_probability(states, counts, c) / base) if base > 0 else 0.0
               for c in channels}
    total = sum(effects.values())
    rows = [(c, effects[c], effects[c] / total if total > 0 else 0.0,
             conversions * effects[c] / total if total > 0 else 0.0) for c in channels]
    return spark.createDataFrame(
        rows, "channel string, removal_effect double, share double, attributed_conversions double")

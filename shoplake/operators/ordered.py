"""Ordered per-key operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(time)`` puts every row of a key in
one task; one automated customer or one endless session would then be sorted
by a single task.  These operators split each key's rows into contiguous
time buckets and window over ``(key, bucket)`` instead.  Only one summary row
per (key, bucket) is windowed per key, and it is joined back on
``(key, bucket)``, the partitioning the rows already have.  Any bucket width
gives the same result; it only bounds the largest task.

Keys must be non-NULL (callers filter NULL keys first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .dedup import order_struct

# Default bucket width: a quarter of an hour of one key's rows per task.
BUCKET_SECONDS = 900


def time_bucket(ts, seconds: int = BUCKET_SECONDS) -> Column:
    """Bucket number of an instant: whole ``seconds`` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def previous_row(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str],
                 carry: list[str], prefix: str = "prev_",
                 bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the row
    before, within ``keys``, ordered by ``time_col`` then ``tiebreak``
    ascending with NULLs last.  The first row of a key gets NULLs.
    ``time_col`` must be non-NULL."""
    order = [time_col, *tiebreak]
    rec = F.struct(order_struct(order).alias("o"),
                   F.struct(*[F.col(c).alias(c) for c in carry]).alias("v"))
    rows = df.withColumns({"_b": time_bucket(time_col, bucket_seconds), "_rec": rec})
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(
        *[F.col(c).asc_nulls_last() for c in order])
    rows = rows.withColumn("_prev", F.lag("_rec").over(in_bucket))
    last = (rows.groupBy(*keys, "_b").agg(F.max("_rec").alias("_last"))
            .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
            .select(*keys, "_b", "_carry"))
    joined = rows.join(last, [*keys, "_b"], "left")
    prev = F.coalesce("_prev", "_carry")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField("v").getField(c).alias(prefix + c) for c in carry])


def session_starts(df: DataFrame, keys: list[str], time_col: str, gap_seconds: int,
                   out: str = "session_start", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add the start time of each row's session.

    Per key, ordered by ``time_col``, a session starts at the first row and
    wherever the gap to the previous row exceeds ``gap_seconds`` (exactly the
    gap continues the session); rows at equal times stay together.
    ``time_col`` must be non-NULL.
    """
    gap = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(time_col))
    rows = df.withColumn("_b", time_bucket(time_col, bucket_seconds))
    w = Window.partitionBy(*keys, "_b").orderBy(time_col)
    prev = F.lag(t).over(w)
    rows = rows.withColumn("_start", F.when(prev.isNotNull() & (t - prev > gap), F.col(time_col)))
    rows = rows.withColumn("_run", F.max("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = rows.groupBy(*keys, "_b").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
        F.max("_start").alias("_inner"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(wk)
    first_starts = prev_last.isNull() | (
        F.unix_micros("_first") - F.unix_micros(prev_last) > gap)
    per_bucket = per_bucket.withColumn("_first_start", F.when(first_starts, F.col("_first")))
    per_bucket = per_bucket.withColumn(
        "_bucket_last_start", F.coalesce("_inner", "_first_start"))
    per_bucket = per_bucket.withColumn("_carried", F.max("_bucket_last_start").over(
        wk.rowsBetween(Window.unboundedPreceding, -1)))
    joined = rows.join(per_bucket.select(*keys, "_b", "_first_start", "_carried"),
                       [*keys, "_b"], "left")
    start = F.coalesce("_run", "_first_start", "_carried")
    return joined.select(*[F.col(c) for c in df.columns], start.alias(out))


def peak_in_window(df: DataFrame, keys: list[str], time_col: str, width_seconds: int,
                   out: str = "peak") -> DataFrame:
    """Per key, the most rows in any window [t, t + width) starting at a row's time.

    Each row is placed in its own width-sized bucket and, as look-ahead, in
    the bucket before; a window starting in bucket m ends before bucket m+2,
    so counting over one (key, bucket) group is exact and no group holds
    more than two buckets of one key.  ``time_col`` must be non-NULL.
    """
    width = width_seconds * 1_000_000
    t = F.unix_micros(F.col(time_col))
    base = df.select(*keys, t.alias("_t"))
    base = base.withColumn("_m", F.floor(F.col("_t") / F.lit(width)))
    own = base.withColumn("_own", F.lit(True))
    ahead = base.withColumn("_m", F.col("_m") - 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy(*keys, "_m").orderBy("_t").rangeBetween(0, width - 1)
    counted = own.unionByName(ahead).withColumn("_n", F.count(F.lit(1)).over(w))
    return (counted.filter("_own").groupBy(*keys).agg(F.max("_n").alias(out)))

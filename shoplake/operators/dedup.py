"""Deduplication with a fixed survivor.

``deduplicate`` keeps one row per key.  NULL key values are equal to each
other.  Among rows of one key, the survivor is the smallest by the
``prefer`` columns, ascending with NULLs last, then by the remaining columns.
The result is therefore independent of input order and partitioning, and
rerunning it on its own output changes nothing.

The plan is one aggregation: Spark's partial aggregation collapses repeats
within each input partition before the shuffle, so a heavily repeated key
costs one row per partition in the exchange, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(cols: list[str], nulls_last: bool = True) -> Column:
    """A struct whose natural order is the ascending order of ``cols``.

    With ``nulls_last`` each column is preceded by its NULL flag, so NULLs sort
    after every value.
    """
    fields = []
    for i, c in enumerate(cols):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def deduplicate(df: DataFrame, keys: list[str], prefer: list[str] | None = None) -> DataFrame:
    """One row per ``keys``; survivor smallest by ``prefer`` (NULLs last)."""
    prefer = list(prefer or [])
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    ordered = prefer + rest
    if not ordered:
        return df.select(*keys).distinct()
    best = F.min(order_struct(ordered)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    picked = {c: F.col(f"_best._v{i}").alias(c) for i, c in enumerate(ordered)}
    return out.select(*[picked[c] if c in picked else F.col(c) for c in df.columns])

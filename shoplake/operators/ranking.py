"""Exact global ranks without a single-partition window.

``rows_below`` gives, for every distinct value of a column, how many rows
hold a strictly smaller value.  Values are counted (map-side combine), the
distinct values are range-partitioned, each partition ranks its own values,
and a table of per-partition totals (one row per partition) supplies each
partition's offset.  No task ever holds more than one range of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir


def rows_below(df: DataFrame, value_col: str, partitions: int | None = None) -> DataFrame:
    """(value, n, below): rows equal to each value, and rows strictly below it."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = (counts.repartitionByRange(parts, "value")
              .withColumn("_part", F.spark_partition_id()).cache())
    local = ranged.withColumn("_local", F.coalesce(F.sum("n").over(
        Window.partitionBy("_part").orderBy("value")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = (ranged.groupBy("_part").agg(F.sum("n").alias("_tot"))
               .withColumn("_offset", F.coalesce(F.sum("_tot").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select("value", "n", (F.col("_local") + F.col("_offset")).alias("below")))


def running_before(df: DataFrame, group: list[str], order: list[str], value: str) -> DataFrame:
    """``df`` with ``before``, the sum of ``value`` over the earlier rows of its group, and a
    ``row_id`` that rises in that order.

    Rows are dealt by ranges of group and order, so a group with most rows is summed by many
    tasks; what earlier ranges hold is added from a table with one row per range and group.
    The dealt rows are checkpointed, as a repeated run could draw other ranges.  Group
    columns must not be null.
    """
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
              .withColumns({"_part": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()}).checkpoint())
    earlier = Window.unboundedPreceding, -1
    parts = ranged.groupBy("_part", *group).agg(F.sum(value).alias("_sum"))
    parts = parts.select("_part", *group, F.coalesce(F.sum("_sum").over(
        Window.partitionBy(*group).orderBy("_part").rowsBetween(*earlier)), F.lit(0)).alias("_earlier"))
    local = F.coalesce(F.sum(value).over(Window.partitionBy("_part", *group).orderBy("row_id").rowsBetween(*earlier)), F.lit(0))
    return ranged.withColumn("_local", local).join(parts, ["_part", *group]).select(
        *df.columns, "row_id", (F.col("_earlier") + F.col("_local")).alias("before"))

"""Numbering the rows of a sorted table without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalexis.session import new_run_dir


def numbered(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """``rows`` with ``place``, from 0 in each group, and ``n``, the size of the group.

    The rows are sorted over all tasks and written once. Then only the number of
    rows that each task holds of each group is summed up, so a group may be of any
    size. ``order`` should leave ties only between equal rows.
    """
    keys = [F.col(group), *order]
    path = new_run_dir(rows.sparkSession, "sorted-rows")
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    spread = rows.sparkSession.read.parquet(path).withColumn("task", F.shiftright("row_id", 33))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = spread.groupBy(group, "task").agg(F.min("row_id").alias("first"), F.count(F.lit(1)).alias("size")).select(
        group, "task", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n")
    )
    return spread.join(runs, [group, "task"]).withColumn("place", F.col("row_id") + F.col("shift")).drop("row_id", "task", "shift")

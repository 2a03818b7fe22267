"""Consecutive numbering in a global order without moving all rows into one task.

Rows are range-partitioned and sorted on the order, and the sorted frame is checkpointed so
that partition membership is fixed. Each row's index within its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, row index in the lower bits);
each partition's offset is the cumulative count of the partitions before it, computed over one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.session import work_root

_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = 1, 2, 3, ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    work_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"),
                           (mid - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)).alias("_local"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_pid", "inner")
    return out.select(*df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(1)).alias(name))

"""Dense surrogate keys without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root


def with_dense_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name``: distinct consecutive integers ``start, start+1, ...`` per row.

    Rows keep their partitions: each row gets its position inside its partition
    plus the number of rows in all earlier partitions. The input is checkpointed
    first so that the per-partition counts and the numbering see the same rows,
    even if a task is retried; the offsets table has one row per partition, so it
    is broadcast with a known bound. No single-partition window over the data.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local_pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.lit(start) + F.col("_off") + local_pos).cast("long"))
                  .drop("_pid", "_mid", "_off"))


def with_unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: unique (not consecutive) integers, computed without any job.

    The id holds the partition index in its high bits and the row's position in the
    low bits, so ids of different tasks never meet; a retried task renumbers only its
    own rows, within its own range.
    """
    return df.withColumn(name, F.monotonically_increasing_id())

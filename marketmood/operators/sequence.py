"""Global row numbers without a single-partition window.

``row_number() OVER (ORDER BY ...)`` without a partition sends every row to
one task.  Instead the rows are range-partitioned and sorted on the order
columns, each row gets its position inside its partition, and each partition
gets the count of rows in the partitions before it.  The per-partition count
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.  The sorted rows are checkpointed to the
shared folder so positions and counts come from the same materialised layout,
even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.session import shared_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row in ``order`` across the whole frame."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism
    )
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    return ranged.join(F.broadcast(offsets), "_pid") \
        .withColumn(name, F.col("_off") + local + F.lit(1)) \
        .drop("_pid", "_mid", "_off")

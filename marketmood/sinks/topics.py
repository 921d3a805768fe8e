"""Topic outputs: keyed records in event-time order, and the console.

With ``servers`` records go to Spark's Kafka sink.  Without it they become a *file topic*: a
Parquet folder with a broker record's columns, which ``sources.topics`` reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketmood.operators.sequence import number_rows


def sink_console(df: DataFrame, checkpoint: str, mode: str = "append", rows: int = 100,
                 trigger: dict | None = None) -> StreamingQuery:
    """Shows each micro-batch on the console, untruncated, in the given output mode."""
    return df.writeStream.outputMode(mode).format("console").option("numRows", str(rows)).option("truncate", "false") \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def numbered_records(records: DataFrame, event_time: str, partitions: int) -> DataFrame:
    """Records with ``partition`` and ``offset``, as a broker would number them.

    A key's records share a partition and are numbered in event-time order; records without
    key are spread by their value.  Offsets run from 0 without gaps.  All partitions are numbered
    at once, by ranges of (topic, partition, time), so a very full one takes several tasks.
    """
    partition = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")
    numbered = number_rows(records.withColumn("partition", partition), ["topic", "partition", event_time, "key"], "_n")
    firsts = numbered.groupBy("topic", "partition").agg(F.min("_n").alias("_first"))  # a row per partition
    return numbered.join(F.broadcast(firsts), ["topic", "partition"]) \
        .withColumn("offset", F.col("_n") - F.col("_first")).drop("_n", "_first")


def publish_keyed(records: DataFrame, event_time: str, servers: str | None = None, path: str | None = None,
                  partitions: int = 8) -> None:
    """Bulk-publishes ``key``/``value`` rows to the ``topic`` named in each row, in one write.

    Each key's records go out in event-time order; the event time travels as the record's
    ``timestamp`` (a producer-set create time).
    """
    if servers:
        together = F.coalesce("key", "value")
        records.repartition("topic", together).sortWithinPartitions(event_time) \
            .select("key", "value", "topic", F.col(event_time).alias("timestamp")) \
            .write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return
    if path is None:
        raise ValueError("give either servers or the path of a file topic")
    numbered_records(records, event_time, partitions).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic", "partition", "offset",
        F.col(event_time).alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.partitionBy("topic").parquet(path)

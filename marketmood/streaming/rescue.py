"""Flat records published again as envelopes, for the jobs that read envelopes only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketmood.operators import records
from marketmood.schemas import BAR_TOPIC, FLAT_BAR_TOPIC, POST_TOPIC
from marketmood.session import work_dir
from marketmood.sources.tables import stream_table
from marketmood.streaming.logs import run_available, write_batch

_RESCUED = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
            "batch long")


def as_envelopes(messages: DataFrame) -> DataFrame:
    """The flat posts and bars among topic records, as records of the topics that hold envelopes.

    ``partition`` and ``offset`` stay those of the flat record, which tell where it came from.  An
    envelope is created when its flat record reached the broker.
    """
    place = ("topic", "partition", "offset", "timestamp")
    created = F.unix_micros("timestamp") / F.lit(1_000_000.0)

    def named(rows: DataFrame, topic: str) -> DataFrame:
        return rows.withColumn("topic", F.lit(topic))

    posts = named(records.parse_flat_posts(messages, POST_TOPIC, keep=("timestamp",)), POST_TOPIC)
    bars = named(records.parse_flat_bars(messages, FLAT_BAR_TOPIC, keep=("timestamp",)), BAR_TOPIC)
    both = records.wrap_post_envelopes(posts, created, keep=place).unionByName(records.wrap_bar_envelopes(bars, created, keep=place))
    return both.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *place,
                       F.lit(0).alias("timestampType"))


def rescue_stream(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publishes the flat records of a stream as envelopes, to the file topics in ``path``.

    Every micro-batch is written once, so another run on the same checkpoint, also after a stop
    halfway, publishes only flat records that have come in since.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(as_envelopes(batch), path, batch_id)

    query = messages.writeStream.option("checkpointLocation", checkpoint)
    return query.trigger(**(trigger or {"processingTime": "10 seconds"})).foreachBatch(publish).start()


def read_rescued(spark: SparkSession, path: str) -> DataFrame:
    """The published envelopes with the place of their flat record and the event time inside their value."""
    published = spark.read.schema(_RESCUED).parquet(path).withColumns(
        {"_key": F.col("key").cast("string"), "_value": F.col("value").cast("string")})
    keep = ("topic", "_key", "_value")
    columns: list[Column | str] = ["topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                                   F.col("_key").alias("key"), F.col("_value").alias("value"), "ts"]
    return records.parse_post_envelopes(published, POST_TOPIC, keep).select(*columns) \
        .unionByName(records.parse_bar_envelopes(published, BAR_TOPIC, keep).select(*columns))


def rescue_flat_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat records of both topics, published as envelopes and read back."""
    base = work_dir(spark, "rescue_flat_records")
    messages = stream_table(spark, base_dir, "post_messages").unionByName(stream_table(spark, base_dir, "bar_messages"))
    run_available([rescue_stream(messages, f"{base}/topics", f"{base}/checkpoint", {"availableNow": True})])
    return read_rescued(spark, f"{base}/topics")

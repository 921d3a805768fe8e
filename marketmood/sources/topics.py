"""Message topics: a broker subscription, or a file topic with the same columns.

A file topic is a Parquet folder whose rows carry a broker record's columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``).  Jobs written against these columns run unchanged on a
Kafka source; the Kafka connector is only needed when ``servers`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.schemas import MESSAGE_SCHEMA
from marketmood.session import use_utc


def source_topic(
    spark: SparkSession,
    topic: str,
    servers: str | None = None,
    path: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream.

    With ``servers`` this is the Kafka source, read from ``starting_offsets``
    (earliest by default, so a new job sees the whole topic); ``min_partitions``
    splits the topic's partitions into more Spark tasks when decoding is the
    bottleneck.  Without it,
    ``path`` names a file topic; its records are filtered to ``topic`` when
    the folder holds several.
    """
    use_utc(spark)
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    if path is None:
        raise ValueError("give either servers or the path of a file topic")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).where(F.col("topic") == topic)


def source_line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options: str) -> DataFrame:
    """Unbounded text lines, one row each, in a ``value`` column.

    ``fmt="text"`` watches a folder; ``fmt="socket"`` passes ``host``/``port``
    options through to Spark's socket source.
    """
    use_utc(spark)
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load(path) if path else reader.load()


def read_topic(spark: SparkSession, topic: str, path: str) -> DataFrame:
    """All records of a file topic as a batch."""
    use_utc(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).where(F.col("topic") == topic)

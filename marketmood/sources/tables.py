"""Batch and streaming readers for the stored input tables.

Each input is one Parquet dataset per name below a base folder.  Streaming
readers use the same files as a file source with an explicit schema, which is
how a recorded topic is replayed; ``maxFilesPerTrigger`` controls how many
files form one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmood.session import use_utc
from marketmood.storage import is_folder


def scan_splits(df: DataFrame) -> int:
    """How many partitions a batch scan of ``df`` starts with."""
    return df.rdd.getNumPartitions()


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """One input table as a batch DataFrame.

    Decoding and scoring are CPU-heavy per row.  When the stored files give
    fewer scan splits than the cluster has task slots (a table written as one
    large row group, say), the rows are spread round-robin over the default
    parallelism; a large table already has more splits than slots and is
    left as scanned.  Pass ``spread=False`` where the scan order matters.
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if scan_splits(df) < slots:
            df = df.repartition(slots)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                 spread: bool = True) -> DataFrame:
    """One input table replayed as a streaming DataFrame with the stored schema.

    A table stored as a folder of part files is watched as it is, so later
    micro-batches pick up files added to it.  The file source takes folders
    only, so a table in a single file is picked from ``base_dir`` by name.  As
    for batch reads, a table stored in fewer splits than the cluster has task
    slots is spread round-robin in each micro-batch, so per-record decoding
    does not run in one task.  (A Kafka source gets the same effect from its
    ``minPartitions`` option.)
    """
    use_utc(spark)
    stored = spark.read.parquet(table_path(base_dir, name))
    reader, path = spark.readStream.schema(stored.schema), table_path(base_dir, name)
    if not is_folder(spark, path):
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), base_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    if "timestamp" in stream.columns and dict(stream.dtypes)["timestamp"].startswith("timestamp"):
        stream = stream.withColumn("timestamp", stream["timestamp"].cast("timestamp"))
    slots = spark.sparkContext.defaultParallelism
    if spread and scan_splits(stored) < slots:
        stream = stream.repartition(slots)
    return stream


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file in ``path`` as a stream; each micro-batch takes up to ``max_files_per_trigger`` files."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_messages(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A recorded topic (``key``, ``value``, ``topic``, ``partition``, ``offset``, ...)."""
    df = read_table(spark, base_dir, name)
    return df.withColumn("timestamp", df["timestamp"].cast("timestamp"))

"""Micro-batch outputs that are safe to replay, and readers for them.

``foreachBatch`` sinks are at-least-once: after a failure Spark may run a
batch again with the same id.  Every writer here puts batch ``n`` in its own
folder ``batch=n``, which appears complete and only once.  A replayed batch
leaves it alone, so a stream that reads the folder sees every file once, too.
An *update log* holds, per batch, the rows
an update-mode query changed; its current state is the last row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketmood.storage import write_once


PIECES = 500  # of a micro-batch at first; small ones are put together
_PIECE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
                   "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}  # also if the rows are persisted


def in_pieces(batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch dealt into pieces of about 16 MB, however large the files that they come from.

    A task otherwise decodes a whole row group, and keeps several times its size if the rows are persisted.
    The settings hold for this stream's session only.
    """
    for key, value in _PIECE_SETTINGS.items():
        batch.sparkSession.conf.set(key, value)
    return batch.hint("rebalance", PIECES)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Writes one micro-batch's rows to its own folder; False if an earlier attempt has done so."""
    return write_once(df, f"{path.rstrip('/')}/batch={batch_id}", fmt)


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows to an update log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a log with their ``batch`` number; empty when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        empty = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        return spark.createDataFrame([], empty)


def last_row_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current state of an update log: for each key, its row from the latest batch."""
    cols = [c for c in log.columns if c not in (*keys, "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])


def run_available(queries: Sequence[StreamingQuery]) -> None:
    """Waits until every query has ended; as soon as any fails, the others are stopped and its error is raised."""
    try:
        while running := [q for q in queries if q.isActive]:
            running[0].awaitTermination(1)
            _raise_failure(queries)
        _raise_failure(queries)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def _raise_failure(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        if q.exception() is not None:
            raise q.exception()

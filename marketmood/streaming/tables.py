"""Tables that a stream keeps current, cut into buckets.

A micro-batch rewrites only the buckets that its rows fall into.  It writes them together as
``batch=n/bucket=b``, complete and only once, so a replayed batch changes nothing and readers
see a batch's changes all at once.  A bucket's newest folder is its current version.

The version before the current one is kept for readers that have just found it; older ones are
deleted by the run that wrote them.  Versions from before a restart stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketmood.storage import delete, names_in, write_once

Transform = Callable[[DataFrame], DataFrame]


class BucketedTable:
    """A table below ``path`` whose rows carry a whole number ``bucket``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._written: dict[int, set[int]] = {}

    def versions(self, before: int | None = None) -> dict[int, list[int]]:
        """The batches that hold a version of each bucket, oldest first."""
        numbers = lambda path, kind: sorted(int(n.removeprefix(kind)) for n in names_in(self.spark, path) if n.startswith(kind))
        found: dict[int, list[int]] = {}
        for batch in numbers(self.path, "batch="):
            if before is None or batch < before:
                for bucket in numbers(f"{self.path}/batch={batch}", "bucket="):
                    found.setdefault(bucket, []).append(batch)
        return found

    def read(self, schema: T.StructType | str, buckets: set[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of ``buckets`` only if given, as they were before batch ``before`` if given."""
        paths = [f"{self.path}/batch={batches[-1]}/bucket={bucket}" for bucket, batches in self.versions(before).items()
                 if buckets is None or bucket in buckets]
        none = self.spark.createDataFrame([], schema)
        if not paths:
            return none
        return self.spark.read.schema(none.schema).option("basePath", self.path).parquet(*paths).select(*none.columns)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Makes ``rows`` the current version of every bucket they fall into, unless this batch has done so before."""
        if write_once(rows.repartition("bucket"), f"{self.path}/batch={batch_id}", partition_by=("bucket",)):
            versions = self.versions()
            self._written[batch_id] = {bucket for bucket, batches in versions.items() if batch_id in batches}
            self._delete_old(versions)

    def _delete_old(self, versions: dict[int, list[int]]) -> None:
        for bucket, batches in versions.items():
            for batch in batches[:-2]:
                if bucket in self._written.get(batch, ()):
                    delete(self.spark, f"{self.path}/batch={batch}/bucket={bucket}")
                    self._written[batch].remove(bucket)
                    if not self._written[batch]:
                        delete(self.spark, f"{self.path}/batch={batch}")
                        del self._written[batch]


def table_keeper(spark: SparkSession, base: str, prepare: Transform, merge: Transform,
                 summarize: Transform | None = None, after: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the tables ``rows`` and ``summaries`` below ``base``.

    ``prepare`` turns a micro-batch into rows with a ``bucket``.  ``merge`` brings them together with
    the rows kept so far; it must give rows of the same columns, whatever the order and grouping of
    its input.  ``summarize`` gives a bucket's summary rows, with ``bucket``; ``after`` runs when both
    tables are written.  A bucket is merged by one task, so choose buckets that fit.
    """
    rows_table, summaries = BucketedTable(spark, f"{base}/rows"), BucketedTable(spark, f"{base}/summaries")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Merged within the batch first, so a key that fills the batch is one row before it moves to its bucket.
        rows = merge(prepare(batch)).persist()
        try:
            touched = {r.bucket for r in rows.select("bucket").distinct().collect()}
            if touched:
                kept = rows_table.read(rows.schema, touched, before=batch_id)
                rows_table.write(merge(kept.unionByName(rows).repartition("bucket")), batch_id)
                if summarize:
                    summaries.write(summarize(rows_table.read(rows.schema, touched, before=batch_id + 1)), batch_id)
            if after:
                after(batch_id)
        finally:
            rows.unpersist()

    return process


def read_kept(spark: SparkSession, base: str, name: str, schema: T.StructType | str) -> DataFrame:
    """The current ``rows`` or ``summaries`` that a ``table_keeper`` keeps below ``base``."""
    return BucketedTable(spark, f"{base}/{name}").read(schema)

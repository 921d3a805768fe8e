"""Tables kept by streams: only touched buckets are rewritten, and old versions go."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from marketmood.storage import names_in
from marketmood.streaming.tables import BucketedTable, table_keeper


def sums(rows):
    return rows.groupBy("bucket", "key").agg(F.sum("n").alias("n"))


def totals(rows):
    return rows.groupBy("bucket").agg(F.sum("n").alias("total"))


def test_only_touched_buckets_change_and_old_versions_go(spark):
    base = tempfile.mkdtemp(prefix="buckets-")
    table, summaries = BucketedTable(spark, f"{base}/rows"), BucketedTable(spark, f"{base}/summaries")
    prepare = lambda df: df.select((F.col("key") % 4).alias("bucket"), "key", "n")
    keep = table_keeper(spark, base, prepare, sums, totals)
    batch = lambda *rows: spark.createDataFrame(rows, "key long, n long")
    keep(batch((0, 1), (1, 1), (5, 2)), 0)
    untouched = names_in(spark, f"{base}/rows/batch=0/bucket=0")
    for n in range(1, 5):
        keep(batch((1, 10), (1, 10)), n)
    keep(batch((1, 10), (1, 10)), 4)  # a replay
    keep(batch(), 5)
    assert table.versions() == {0: [0], 1: [3, 4]}
    assert names_in(spark, f"{base}/rows/batch=0/bucket=0") == untouched
    assert names_in(spark, f"{base}/rows") == ["batch=0", "batch=3", "batch=4"]
    schema = sums(prepare(batch())).schema
    assert sorted(map(tuple, table.read(schema).collect())) == [(0, 0, 1), (1, 1, 81), (1, 5, 2)]
    assert sorted(map(tuple, summaries.read(totals(table.read(schema)).schema).collect())) == [(0, 1), (1, 83)]


def test_a_run_deletes_only_versions_it_wrote(spark):
    base = tempfile.mkdtemp(prefix="buckets-")
    rows = lambda n: spark.createDataFrame([(0, n)], "bucket long, n long")
    before = BucketedTable(spark, base)
    before.write(rows(0), 0)
    after = BucketedTable(spark, base)  # as after a restart
    for n in range(1, 5):
        after.write(rows(n), n)
    assert after.versions() == {0: [0, 3, 4]}
    assert after.read(rows(0).schema, before=4).first().n == 3


def test_nothing_kept_yet(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="buckets-") + "/none")
    assert table.read(spark.createDataFrame([], "bucket long, n long").schema).count() == 0

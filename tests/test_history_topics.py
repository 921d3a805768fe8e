"""The published histories: complete, numbered, in event-time order per key, and countable to the last record."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketmood.plans import history, study
from marketmood.sinks.topics import numbered_records


@pytest.mark.parametrize("which", ["small", "odd"])
def test_topics_hold_every_record_in_order(spark, request, which):
    base = request.getfixturevalue(which)
    rows = history.publish_history_topics(spark, base).collect()
    want = history.publish_history(spark, base)
    assert Counter((r.topic, r.key, r.value) for r in rows) == Counter((r.topic, r.key, r.value) for r in want.collect())
    by_key, offsets = defaultdict(list), defaultdict(list)
    for r in rows:
        offsets[r.topic, r.partition].append(r.offset)
        if r.key is not None:
            by_key[r.topic, r.key].append((r.partition, r.offset, r.ts))
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
    for found in by_key.values():
        found.sort()
        assert len({p for p, _, _ in found}) == 1 and [t for _, _, t in found] == sorted(t for _, _, t in found)


def test_records_without_key_are_spread(spark):
    rows = spark.range(1000).select(F.lit(None).cast("string").alias("key"), F.col("id").cast("string").alias("value"),
                                    F.lit("t").alias("topic"), F.timestamp_seconds("id").alias("ts"))
    counts = {r.partition: r["count"] for r in numbered_records(rows, "ts", 4).groupBy("partition").count().collect()}
    assert len(counts) == 4 and max(counts.values()) < 400


def test_faults_are_counted(spark):
    rows = [("t", 0, 0, "a", 2), ("t", 0, 1, "a", 1), ("t", 0, 2, "b", 1), ("t", 1, 0, "b", 1), ("t", 1, 1, None, 0)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, ts int")
    assert history.delivery_faults(df) == {"split": 1, "unordered": 1}


def test_study_counts_every_cleaned_record(spark, small):
    days = {r.day: r for r in study.replay_history_study(spark, small).collect()}
    posts = Counter(r.ts.date() for r in history.kept_posts(spark, small).collect())
    bars = defaultdict(list)
    for r in history.kept_bars(spark, small).collect():
        bars[r.ts.date()].append(r.close)
    assert set(days) == set(posts) | set(bars)
    for day, row in days.items():
        assert (row.posts, row.bars) == (posts[day], len(bars[day]))
        assert row.average_close == (pytest.approx(sum(bars[day]) / len(bars[day])) if bars[day] else None)

"""Live tables equal the batch results, whatever the micro-batches, late records and repeated messages."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import functions as F

from compare import diff
from marketmood.operators import charts as chart_operators
from marketmood.plans import charts, inputs
from marketmood.schemas import MESSAGE_SCHEMA
from marketmood.sources.tables import stream_folder
from marketmood.streaming import jobs, live
from marketmood.streaming.logs import run_available

DRAIN = {"availableNow": True}


def arriving(spark, messages, path, parts=2):
    """The messages as several files, dealt by offset, so that every hour is revised."""
    for part in range(parts):
        messages.where(F.col("offset") % parts == part).coalesce(1).write.parquet(f"{path}/part={part}")
        time.sleep(1.0)
    return stream_folder(spark, f"{path}/*", MESSAGE_SCHEMA, 1)


def same(got, want):
    only_got, only_want = diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert not only_got and not only_want, (list(only_got.items())[:3], list(only_want.items())[:3])


def test_hourly_chart_equals_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="chart-")
    posts, bars = inputs.post_messages(spark, odd), inputs.bar_messages(spark, odd)
    run_available([live.hourly_chart_stream(arriving(spark, posts, f"{base}/posts"), arriving(spark, bars, f"{base}/bars"),
                                            inputs.lexicon(spark, odd), f"{base}/chart", f"{base}/checkpoint", DRAIN)])
    of_posts = inputs.scored_posts(spark, odd).where("ts is not null").groupBy(F.date_trunc("hour", "ts").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment_polarity").alias("sentiment"))
    want = charts.price_development(spark, odd).join(of_posts, "window_start", "full") \
        .fillna(0, ["bars", "posts"]).select(*live.CHART_COLUMNS)
    same(live.read_hourly_chart(spark, f"{base}/chart"), want)


def test_author_totals_count_repeated_messages_once(spark, odd):
    base = tempfile.mkdtemp(prefix="authors-")
    lexicon = inputs.lexicon(spark, odd)
    posts = arriving(spark, inputs.post_messages(spark, odd), f"{base}/posts")
    run_available([jobs.enrich_post_stream(posts, lexicon, f"{base}/topic", f"{base}/rejects", f"{base}/enrichment", DRAIN)])
    spark.read.parquet(f"{base}/topic/batch=0").write.parquet(f"{base}/topic/batch=0-again")
    scored = stream_folder(spark, f"{base}/topic/*", "key string, value string", 3)
    run_available([live.author_totals_stream(scored, f"{base}/authors", f"{base}/totals", DRAIN, offsets_per_bucket=100)])
    want = inputs.scored_posts(spark, odd).groupBy("author").agg(
        F.count(F.lit(1)), F.sum("likes"), F.avg("sentiment_polarity"))
    same(live.read_author_totals(spark, f"{base}/authors"), want)


def test_bucket_leaders_hold_the_first_posts(spark, small):
    posts = inputs.decoded_posts(spark, small).withColumn("bucket", F.pmod("id", F.lit(5)))
    latest = chart_operators.latest_per_post(posts, [*jobs.POST_TABLE_COLUMNS, "bucket"], ["bucket"]).persist()
    leaders = chart_operators.leaders_per_bucket(latest, "hottest", 10)
    assert leaders.count() == 50
    same(chart_operators.hottest_posts(leaders, 10), chart_operators.hottest_posts(latest, 10))
    latest.unpersist()

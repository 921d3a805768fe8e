"""Streaming jobs: late rows per output mode, restart on a checkpoint, streams equal batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from compare import diff
from marketmood.functions.sentiment import add_sentiment_scores
from marketmood.operators import charts, records, windows
from marketmood.plans import charts as chart_jobs
from marketmood.plans import inputs
from marketmood.schemas import MESSAGE_SCHEMA
from marketmood.sources.tables import stream_folder
from marketmood.streaming import jobs
from marketmood.streaming.logs import in_pieces, run_available


def write_files(spark, frames, path, first=0):
    """Each frame becomes its own file set, written in order so the file source reads them in order."""
    for i, df in enumerate(frames, start=first):
        df.coalesce(1).write.parquet(f"{path}/chunk={i:04d}")
        time.sleep(1.0)


def same_rows(a, b):
    only_a, only_b = diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not only_a and not only_b, (list(only_a.items())[:3], list(only_b.items())[:3])


def test_enrichment_resumes_after_a_restart(spark, small):
    base = tempfile.mkdtemp(prefix="restart-")
    msgs = inputs.post_messages(spark, small)
    lex = inputs.lexicon(spark, small)
    parts = [msgs.where(F.col("offset") % 3 == k) for k in range(3)]
    # First stretch: two files; second stretch: one more file, same checkpoint.
    write_files(spark, parts[:2], f"{base}/src")
    for stretch in range(2):
        if stretch == 1:
            write_files(spark, parts[2:], f"{base}/src", first=2)
        q = jobs.enrich_post_stream(stream_folder(spark, f"{base}/src/*", MESSAGE_SCHEMA, 1), lex,
                                    f"{base}/topic", f"{base}/rejects", f"{base}/ck", {"availableNow": True})
        run_available([q])
    out = jobs.read_scored_topic(spark, f"{base}/topic", tagged=True)
    assert out.count() == out.select("partition", "offset").distinct().count()
    batch = jobs.scored_post_values(add_sentiment_scores(records.parse_post_envelopes(msgs), lex))
    same_rows(out, batch)


def test_a_micro_batch_is_decoded_in_pieces_whatever_its_files(spark):
    base, seen = tempfile.mkdtemp(prefix="pieces-"), []
    noise = F.concat_ws("", *[F.sha2(F.concat_ws(":", "id", F.lit(i)), 512) for i in range(8)])
    spark.range(80_000).select(noise.alias("value")).coalesce(1).write.parquet(f"{base}/src/one")  # made up, 80 MB

    def process(batch, batch_id):
        rows = in_pieces(batch).persist()
        sizes = rows.groupBy(F.spark_partition_id()).agg(F.sum(F.length("value"))).collect()
        seen.append(sorted(size for _, size in sizes))
        rows.unpersist()

    run_available([stream_folder(spark, f"{base}/src/*", "value string").writeStream.trigger(availableNow=True)
                   .option("checkpointLocation", f"{base}/ck").foreachBatch(process).start()])
    assert len(seen) == 1 and sum(seen[0]) == 80_000 * 8 * 128 and seen[0][-1] < sum(seen[0]) / 4


def test_posts_and_rejects_are_decoded_side_by_side(spark, small):
    messages = inputs.post_messages(spark, small)
    decoded = records.posts_and_rejects(messages)
    assert not [kind for _, kind in decoded.dtypes if "variant" in kind or "map" in kind]  # parsed documents aren't kept
    posts = records.parse_post_envelopes(messages).drop("created_at", "schema_version")
    same_rows(decoded.where("reason is null").select(*posts.columns), posts)
    rejects = records.reject_bad_messages(messages)
    assert rejects.count()
    same_rows(decoded.where("reason is not null").select(*rejects.columns), rejects)


def test_a_failing_query_stops_the_others(spark):
    base = tempfile.mkdtemp(prefix="failing-")
    rates = spark.readStream.format("rate").load()

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    steady = rates.writeStream.option("checkpointLocation", f"{base}/a").format("noop").start()
    failing = rates.writeStream.option("checkpointLocation", f"{base}/b").foreachBatch(fail).start()
    with pytest.raises(Exception, match="made to fail"):
        run_available([steady, failing])
    assert not steady.isActive


def test_update_stream_equals_batch(spark, small):
    same_rows(jobs.stream_engagement_update_query(spark, small), chart_jobs.tumbling_engagement(spark, small))
    same_rows(jobs.delimited_window_stream_query(spark, small), chart_jobs.tumbling_engagement(spark, small))
    same_rows(jobs.stream_union_resolutions_query(spark, small), chart_jobs.union_resolutions(spark, small))
    same_rows(jobs.window_metrics_stream_query(spark, small), chart_jobs.tumbling_sentiment(spark, small))


def test_append_streams_emit_closed_windows_once(spark, medium):
    scored = inputs.scored_posts(spark, medium)
    limit = scored.agg(F.max("ts")).first()[0] - dt.timedelta(hours=4)
    batch = chart_jobs.tumbling_sentiment(spark, medium).where(F.col("window_end") <= F.lit(limit))
    same_rows(jobs.stream_tumbling_sentiment_query(spark, medium), batch)
    bars = inputs.decoded_bars(spark, medium)
    bar_limit = bars.agg(F.max("ts")).first()[0] - dt.timedelta(hours=4)
    same_rows(jobs.stream_tumbling_price_query(spark, medium),
              chart_jobs.tumbling_price(spark, medium).where(F.col("window_end") <= F.lit(bar_limit)))
    joined = chart_jobs.sentiment_price_series(spark, medium).where(F.col("window_end") <= F.lit(min(limit, bar_limit)))
    same_rows(jobs.stream_sentiment_price_join_query(spark, medium), joined)


def test_archives_round_trip_and_export_prunes_dates(spark, medium):
    bars = records.parse_bar_envelopes(inputs.bar_messages(spark, medium)).drop("created_at", "schema_version") \
        .withColumn("date", F.to_date("ts"))
    same_rows(jobs.archive_bars_query(spark, medium), bars)
    posts = inputs.decoded_posts(spark, medium).drop("schema_version").withColumn("date", F.to_date("ts"))
    same_rows(jobs.archive_posts_query(spark, medium), posts)
    base = tempfile.mkdtemp(prefix="archive-")
    jobs.archive_bars_query(spark, medium, base)
    from marketmood.sinks.files import export_history

    extract = export_history(spark, f"{base}/archive", "2018-01-01 00:00:00", "2018-02-01 00:00:00")
    plan = extract._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    want = bars.where((F.col("ts") >= F.lit("2018-01-01")) & (F.col("ts") < F.lit("2018-02-01"))).drop("date")
    same_rows(extract, want)


@pytest.mark.parametrize("kind", ["recent", "hottest"])
def test_kept_tables_equal_batch_over_several_batches(spark, small, kind):
    base = tempfile.mkdtemp(prefix=f"kept-{kind}-")
    msgs = inputs.post_messages(spark, small)
    write_files(spark, [msgs.where(F.col("offset") % 4 == k) for k in range(4)], f"{base}/src")
    posts = records.parse_post_envelopes(stream_folder(spark, f"{base}/src/*", MESSAGE_SCHEMA, 1))
    run_available([jobs.kept_table_stream(posts, f"{base}/out", f"{base}/ck", kind, 10, {"availableNow": True})])
    got = jobs.read_kept_table(spark, f"{base}/out", kind)
    decoded = inputs.decoded_posts(spark, small)
    want = charts.recent_posts(decoded, 10) if kind == "recent" else charts.hottest_posts(decoded, 10)
    same_rows(got, want)


def test_scored_topic_values_are_json(spark, small):
    out = jobs.enrich_post_stream_query(spark, small)
    assert out.count() == inputs.decoded_posts(spark, small).count()
    assert json.loads(json.dumps(out.first().asDict(), default=str))


def test_post_table_upsert_is_replay_safe(spark, small):
    base = tempfile.mkdtemp(prefix="post-table-")
    msgs = inputs.post_messages(spark, small)
    # The same records twice, in reverse halves: older copies must never win.
    halves = [msgs.where(F.col("offset") % 2 == 1), msgs.where(F.col("offset") % 2 == 0), msgs]
    write_files(spark, halves, f"{base}/src")
    posts = records.parse_post_envelopes(stream_folder(spark, f"{base}/src/*", MESSAGE_SCHEMA, 1))
    run_available([jobs.post_table_stream(posts, f"{base}/out", f"{base}/ck", trigger={"availableNow": True})])
    got = jobs.read_post_table(spark, f"{base}/out").select("id", "author", "ts", "likes", "replies", "retweets",
                                                            "created_at")
    same_rows(got, charts.latest_post_counters(inputs.decoded_posts(spark, small)))


def test_running_mean_stream_equals_batch(spark, small):
    base = tempfile.mkdtemp(prefix="running-mean-")
    events = spark.read.parquet(f"{small}/events.parquet")
    write_files(spark, [events.where(F.col("event_id") % 3 == k) for k in range(3)], f"{base}/src")
    stream = stream_folder(spark, f"{base}/src/*", events.schema, 1)
    q = jobs.running_mean_update(stream, "event_type", "value", f"{base}/log", f"{base}/ck", {"availableNow": True})
    run_available([q])
    got = jobs.read_running_mean(spark, f"{base}/log", "event_type")
    same_rows(got, windows.running_mean_by_key(events, "event_type", "value"))


def test_capped_complete_stream_equals_batch(spark, small):
    base = tempfile.mkdtemp(prefix="capped-")
    lines = spark.read.parquet(f"{small}/post_lines.parquet")
    write_files(spark, [lines.where(F.length("value") % 2 == k) for k in range(2)], f"{base}/src")
    from marketmood.schemas import LINE_SCHEMA

    stream = stream_folder(spark, f"{base}/src/*", LINE_SCHEMA, 1)
    run_available([jobs.newest_windows_complete(stream, f"{base}/log", f"{base}/ck", 50, trigger={"availableNow": True})])
    got = jobs.read_latest_snapshot(spark, f"{base}/log")
    want = chart_jobs.newest_windows(spark, small).orderBy(F.col("window_start").desc()).limit(50)
    same_rows(got, want)

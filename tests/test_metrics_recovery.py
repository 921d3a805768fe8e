"""The metrics job gives the same windows whichever of its queries fails, and a replayed batch counts once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff
from marketmood.operators import windows
from marketmood.plans import inputs
from marketmood.schemas import MESSAGE_SCHEMA
from marketmood.sources.tables import stream_folder
from marketmood.streaming import jobs
from marketmood.streaming.logs import run_available, write_batch


def test_a_batch_written_twice_is_read_once(spark, tmp_path):
    row = spark.createDataFrame([(0, 1, None, '{"id": 1, "likes": 3, "timestamp": 1520157600}', "t")], jobs._SCORED_TOPIC_SCHEMA)
    assert write_batch(row, f"{tmp_path}/topic", 0)
    seen = []

    def read():
        stream = jobs.scored_post_stream(spark, f"{tmp_path}/topic")
        run_available([stream.writeStream.option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True)
                       .foreachBatch(lambda df, _: seen.extend(r.id for r in df.collect())).start()])

    read()
    assert not write_batch(row, f"{tmp_path}/topic", 0)
    read()
    assert seen == [1]


@pytest.mark.parametrize("fails", ["post_messages", "bar_messages", "scored"])
def test_same_windows_whichever_query_fails(spark, small, tmp_path, monkeypatch, fails):
    tables = {"post_messages": inputs.post_messages(spark, small), "bar_messages": inputs.bar_messages(spark, small)}
    for name, df in tables.items():
        for k in range(3):
            df.where(F.col("offset") % 3 == k).coalesce(1).write.parquet(f"{tmp_path}/{name}/chunk={k}")
    streams = {name: stream_folder(spark, f"{tmp_path}/{name}/*", MESSAGE_SCHEMA, 1) for name in tables}
    lexicon, base = inputs.lexicon(spark, small), f"{tmp_path}/job"

    def failing(df, column, part):
        bad = F.when(F.input_file_name().contains(part), F.raise_error("made to fail").cast(df.schema[column].dataType))
        return df.withColumn(column, F.coalesce(bad, column))

    with monkeypatch.context() as patched, pytest.raises(Exception, match="made to fail"):
        first = dict(streams)
        if fails == "scored":
            read = jobs.stream_folder
            patched.setattr(jobs, "stream_folder", lambda *a: failing(read(*a), "value", "batch=1"))
        else:
            first[fails] = failing(streams[fails], "value", "chunk=1")
        jobs.run_window_metrics(*first.values(), lexicon, base, mode="complete")
    jobs.run_window_metrics(*streams.values(), lexicon, base, mode="complete")

    posts = windows.tumbling_sentiment(inputs.scored_posts(spark, small))
    bars = windows.tumbling_price(inputs.decoded_bars(spark, small))
    want = [("TWEET_AGGREGATE", r.window_start, r.window_end, r.total_tweets, r.total_likes, r.sentiment, None)
            for r in posts.collect()]
    want += [("BITCOIN_AGGREGATE", r.window_start, r.window_end, r.total_records, None, None, r.average_close)
             for r in bars.collect()]
    assert diff([tuple(r) for r in jobs.published_windows(spark, base).collect()], want) == ({}, {})

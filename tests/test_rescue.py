"""Flat records as envelopes: decoded to the same values, and published once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import diff
from marketmood.operators import records
from marketmood.plans import inputs
from marketmood.schemas import BAR_TOPIC, FLAT_BAR_TOPIC, POST_TOPIC
from marketmood.sources.tables import stream_table
from marketmood.streaming.logs import run_available
from marketmood.streaming.rescue import as_envelopes, read_rescued, rescue_stream


def same(got, want):
    only_got, only_want = diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert not only_got and not only_want, (list(only_got.items())[:3], list(only_want.items())[:3])


def test_envelopes_hold_the_flat_values(spark, odd):
    for name, topic, flat, enveloped, source in (
        ("post_messages", POST_TOPIC, records.parse_flat_posts, records.parse_post_envelopes, POST_TOPIC),
        ("bar_messages", BAR_TOPIC, records.parse_flat_bars, records.parse_bar_envelopes, FLAT_BAR_TOPIC),
    ):
        messages = inputs.read_messages(spark, odd, name)
        want = flat(messages, source)
        assert want.count() > 0
        got = enveloped(as_envelopes(messages), topic, keep=("timestamp",))
        same(got.select(*want.columns), want)
        assert got.where(F.abs(F.col("created_at") - F.unix_micros("timestamp") / 1e6) > 1e-6).count() == 0


def test_a_second_run_publishes_nothing_new(spark, small):
    base = tempfile.mkdtemp(prefix="rescue-")
    found = []
    for _ in range(2):
        messages = stream_table(spark, small, "post_messages").unionByName(stream_table(spark, small, "bar_messages"))
        run_available([rescue_stream(messages, f"{base}/topics", f"{base}/checkpoint", {"availableNow": True})])
        found.append(read_rescued(spark, f"{base}/topics").count())
    assert found[0] == found[1] > 0

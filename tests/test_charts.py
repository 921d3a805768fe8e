"""Chart, view and extraction jobs against brute-force Python versions over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import brute
from compare import diff
from marketmood.operators import records
from marketmood.plans import charts as chart_jobs
from marketmood.plans import history, inputs, topics
from test_sentiment import python_score

BAR_FIELDS = ["open", "high", "low", "close", "volume_btc", "volume_currency", "weighted_price"]
FLAT_FIELDS = ["Open", "High", "Low", "Close", "Volume_(BTC)", "Volume_(Currency)", "Weighted_Price"]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def check(got, want, digits=9):
    only_got, only_want = diff(got, want, digits)
    assert not only_got and not only_want, (list(only_got.items())[:3], list(only_want.items())[:3])


def message_rows(spark, base, name):
    return inputs.bar_messages(spark, base).collect() if name == "bar" else inputs.post_messages(spark, base).collect()


def text(v):
    return None if v is None else bytes(v).decode("utf-8", errors="replace")


def decoded_bars(msgs):
    out = []
    for m in msgs:
        if m["topic"] == "BITCOIN_INGESTION":
            env, body = brute.envelope_body(text(m["value"]))
            if body is None:
                continue
            vals = [brute.as_double(body.get(f)) for f in BAR_FIELDS]
            out.append((m, brute.epoch_ts(body.get("timestamp")), vals))
        elif m["topic"] == "BTC_INGESTION":
            obj = brute.lenient(text(m["value"]))
            if not isinstance(obj, dict):
                continue
            out.append((m, brute.epoch_ts(obj.get("Timestamp")), [brute.as_double(obj.get(f)) for f in FLAT_FIELDS]))
    return out


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_price_development(spark, request, which):
    base = request.getfixturevalue(which)
    bars = [b for b in decoded_bars(message_rows(spark, base, "bar")) if b[1] is not None]
    chosen = {}
    for m, ts, vals in bars:
        key = (m["timestamp"], m["partition"], m["offset"])
        if ts not in chosen or key > chosen[ts][0]:
            chosen[ts] = (key, vals)
    hours = collections.defaultdict(list)
    for ts, (_k, vals) in chosen.items():
        hours[brute.hour(ts)].append((ts, vals))
    want = []
    for h, items in hours.items():
        items.sort()
        opens = [v[0] for _t, v in items if v[0] is not None]
        closes = [v[3] for _t, v in items if v[3] is not None]
        highs = [v[1] for _t, v in items if v[1] is not None]
        lows = [v[2] for _t, v in items if v[2] is not None]
        vb = [v[4] for _t, v in items if v[4] is not None]
        vc = [v[5] for _t, v in items if v[5] is not None]
        svb, svc = (sum(vb) if vb else None), (sum(vc) if vc else None)
        wp = svc / svb if svb not in (None, 0) and svc is not None else None
        want.append((h, h + dt.timedelta(hours=1),
                     opens[0] if opens else None, max(highs) if highs else None, min(lows) if lows else None,
                     closes[-1] if closes else None, svb, svc, wp, len(items)))
    check(rows_of(chart_jobs.price_development(spark, base)), want, digits=7)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_hourly_sentiment_price(spark, request, which):
    base = request.getfixturevalue(which)
    lex = {r["word"]: r.asDict() for r in inputs.lexicon(spark, base).collect()}
    posts = collections.defaultdict(list)
    for m in message_rows(spark, base, "post"):
        env, body = brute.envelope_body(text(m["value"]))
        if body is None:
            continue
        ts = brute.epoch_ts(body.get("timestamp"))
        if ts is None:
            continue
        t = body.get("text")
        pol = python_score(t if isinstance(t, str) else None, lex)[0] if isinstance(t, str) or t is None else None
        posts[brute.hour(ts)].append((brute.as_int(body.get("likes")), pol))
    closes = collections.defaultdict(list)
    for _m, ts, vals in decoded_bars(message_rows(spark, base, "bar")):
        if ts is not None and _m["topic"] == "BITCOIN_INGESTION":
            closes[brute.hour(ts)].append(vals[3])
    want = []
    for h in set(posts) & set(closes):
        likes = [x for x, _p in posts[h] if x is not None]
        pols = [p for _x, p in posts[h] if p is not None]
        cl = [c for c in closes[h] if c is not None]
        want.append((h, len(posts[h]), sum(likes) if likes else None,
                     sum(pols) / len(pols) if pols else None, sum(cl) / len(cl) if cl else None))
    check(rows_of(chart_jobs.hourly_sentiment_price(spark, base)), want)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_envelope_views(spark, request, which):
    base = request.getfixturevalue(which)
    for name, msgs, job in (("post", message_rows(spark, base, "post"), topics.post_envelope_view),
                            ("bar", message_rows(spark, base, "bar"), topics.bar_envelope_view)):
        want = []
        for m in msgs:
            if name == "bar" and m["topic"] != "BITCOIN_INGESTION":
                continue
            env = brute.lenient(text(m["value"]))
            if not isinstance(env, dict):
                continue
            p = env.get("payload")
            payload = p if isinstance(p, str) or p is None else json.dumps(p, separators=(",", ":"))
            sv = env.get("schema_version")
            want.append((m["partition"], m["offset"], payload, brute.as_double(env.get("created_at")),
                         brute.as_int(sv) if not isinstance(sv, str) else brute.as_int(sv)))
        check(rows_of(job(spark, base)), want)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_strict_extraction(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for m in message_rows(spark, base, "post"):
        v = brute.strict(text(m["value"])) if m["value"] is not None else None
        p = brute.strict(v["payload"]) if isinstance(v, dict) and isinstance(v.get("payload"), str) else None
        if not isinstance(p, dict):
            want.append((m["partition"], m["offset"]) + (None,) * 9)
            continue
        def s(k, p=p):
            return p.get(k) if isinstance(p.get(k), str) else None

        want.append((m["partition"], m["offset"], brute.as_int(p.get("id")), s("user"), s("fullname"), s("url"),
                     brute.as_int(p.get("timestamp")), brute.as_int(p.get("replies")), brute.as_int(p.get("likes")),
                     brute.as_int(p.get("retweets")), s("text")))
    check(rows_of(topics.extract_post_fields(spark, base)), want)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_key_value_text(spark, request, which):
    base = request.getfixturevalue(which)
    want = [(m["topic"], m["partition"], m["offset"], text(m["key"]), text(m["value"]))
            for m in message_rows(spark, base, "post")]
    check(rows_of(topics.decode_key_value(spark, base)), want)


def test_wrapped_envelopes_decode_back(spark, medium):
    kept = history.kept_posts(spark, medium)
    wrapped = records.wrap_post_envelopes(kept, 1700000000.25).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("TWEET_INGESTION").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"))
    back = records.parse_post_envelopes(wrapped).drop("partition", "offset", "created_at", "schema_version")
    check(rows_of(back), rows_of(kept))
    bars = history.kept_bars(spark, medium)
    wrapped_bars = records.wrap_bar_envelopes(bars, 1700000000.25).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("BITCOIN_INGESTION").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"))
    back_bars = records.parse_bar_envelopes(wrapped_bars).drop("partition", "offset", "created_at", "schema_version")
    check(rows_of(back_bars), rows_of(bars))


def test_encoded_rows_parse_back(spark, small):
    for r in topics.encode_rows_json(spark, small).collect():
        obj = json.loads(r["value"])
        assert "\n" not in r["value"] and obj["word"] == r["word"]
        assert None not in obj.values()


def test_publish_history_order(spark, medium):
    import glob
    import tempfile

    out = tempfile.mkdtemp(prefix="publish-") + "/run"
    got = [tuple(r) for r in history.publish_history(spark, medium, out).orderBy("seq").collect()]
    posts = records.wrap_post_envelopes(history.kept_posts(spark, medium), history.PUBLISH_CREATED_AT, keep=("ts",))
    bars = records.wrap_bar_envelopes(history.kept_bars(spark, medium), history.PUBLISH_CREATED_AT, keep=("ts",))
    rows = [(r.ts, 1, r.key, r.value, "TWEET_INGESTION") for r in posts.collect()]
    rows += [(r.ts, 0, r.key, r.value, "BITCOIN_INGESTION") for r in bars.collect()]
    rows.sort(key=lambda t: (t[0], t[1], t[2] is not None, t[2] or "", t[3]))
    want = [(i + 1, topic, key, value) for i, (_ts, _k, key, value, topic) in enumerate(rows)]
    assert got == want
    assert glob.glob(f"{out}/topics/topic=TWEET_INGESTION/*.parquet")
    assert glob.glob(f"{out}/topics/topic=BITCOIN_INGESTION/*.parquet")

"""Topic decoding: envelopes, flat records, rejects and strict extraction.

The message texts below are made up for the tests.
"""

from __future__ import annotations

import ast
import json
import re

import pytest
from pyspark.sql import functions as F

from marketmood.operators import records

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint"


def messages(spark, values, topic="TWEET_INGESTION"):
    rows = [(None, None if v is None else v.encode("utf-8"), topic, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def envelope(payload, created_at=1700000000.25, version=1):
    return json.dumps({"payload": payload, "created_at": created_at, "schema_version": version})


def test_envelope_round_trip_keeps_large_ids_and_text(spark):
    post = {"id": 900000000000000001, "user": "u1", "fullname": "User 🙌", "url": None, "timestamp": 1520157600,
            "replies": 0, "likes": 2, "retweets": 1, "text": "first; second\n\nthird \"quoted\""}
    quoted = dict(post, id="1119660269885194751")
    got = records.parse_post_envelopes(messages(spark, [envelope(json.dumps(post)), envelope(json.dumps(quoted))]))
    rows = got.orderBy("offset").collect()
    assert rows[0]["id"] == 900000000000000001 and rows[1]["id"] == 1119660269885194751
    assert rows[0]["text"] == post["text"] and rows[0]["fullname"] == "User 🙌"
    assert rows[0]["created_at"] == 1700000000.25 and rows[0]["schema_version"] == 1


def test_counters_must_be_integers_and_bad_ids_keep_the_row(spark):
    payloads = [{"id": "id:5", "likes": 12.5, "replies": "3", "retweets": 4, "timestamp": "2018-01-01"},
                {"id": "5", "likes": 12.0, "replies": True, "retweets": 2**70, "timestamp": "1520157600"}]
    rows = records.parse_post_envelopes(messages(spark, [envelope(json.dumps(p)) for p in payloads])).orderBy("offset").collect()
    assert [(r.id, r.likes, r.replies, r.retweets, r.ts) for r in rows] == [(None, None, None, 4, None), (5, None, None, None, None)]


def test_quoted_prices_are_no_numbers(spark):
    payload = json.dumps({"timestamp": 1520157600, "open": "1.5", "close": 2, "high": 1e300, "low": True})
    row = records.parse_bar_envelopes(messages(spark, [envelope(payload)], "BITCOIN_INGESTION")).first()
    assert (row.open, row.close, row.high, row.low) == (None, 2.0, 1e300, None)
    flat = records.parse_flat_bars(messages(spark, ["{'Timestamp': 1520157600, 'Open': '1.5', 'Close': 2.5}"], "BTC_INGESTION")).first()
    assert (flat.open, flat.close) == (None, 2.5)


@pytest.mark.parametrize("behind", ["] junk", " junk", ", {}", "] ", ', {"seal": "0"}]'])
def test_text_behind_an_object_makes_it_unreadable(spark, behind):
    good = envelope(json.dumps({"id": 1}))
    found = messages(spark, [good, good + behind, envelope(json.dumps({"id": 1}) + behind)])
    assert [r.offset for r in records.parse_post_envelopes(found).collect()] == [0]
    assert {r.offset: r.reason for r in records.reject_bad_messages(found).collect()} == {1: "not_json", 2: "bad_payload"}
    assert [r.id for r in records.extract_post_fields(found).orderBy("offset").collect()] == [1, None, None]


def test_reject_reasons(spark):
    values = [None, "ping", "[1, 2]", '{"created_at": 1.5}', '{"payload": ""}', '{"payload": null}',
              '{"payload": "{\\"id\\": 1, \\"u"}', envelope(json.dumps({"id": 1})),
              "{'id': '5', 'user': 'u', 'text': 'it\\'s'}", '{"payload": {"id": 1}}']
    got = {r["offset"]: r["reason"] for r in records.reject_bad_messages(messages(spark, values)).collect()}
    assert got == {0: "null_value", 1: "not_json", 2: "not_json", 3: "no_payload", 4: "bad_payload",
                   5: "bad_payload", 6: "bad_payload", 9: "bad_payload"}


def test_flat_posts_single_quoted(spark):
    value = "{'id': '939153959243745349', 'user': 'u', 'fullname': 'F', 'url': 'url', " \
            "'timestamp': '2017-12-08 15:25:27+02', 'replies': 0, 'likes': 6, 'retweets': '2', 'text': \"don't\"}"
    row = records.parse_flat_posts(messages(spark, [value])).first()
    assert row["id"] == 939153959243745349 and row["text"] == "don't" and row["retweets"] == 2
    assert str(row["ts"]) == "2017-12-08 13:25:27"


def test_flat_bars_with_nan(spark):
    value = "{'Timestamp': 1544328000, 'Open': 5693.39, 'High': NaN, 'Low': 5690.95, 'Close': 5701.42, " \
            "'Volume_(BTC)': 0.5, 'Volume_(Currency)': 1978.9, 'Weighted_Price': 5693.4}"
    row = records.parse_flat_bars(messages(spark, [value], "BTC_INGESTION")).first()
    assert row["open"] == 5693.39 and row["high"] is None and row["volume_btc"] == 0.5


def test_strict_extraction_rejects_nan_and_quotes(spark):
    good = envelope(json.dumps({"timestamp": 1460268000, "open": 549.01, "high": 549.08, "low": 548.55,
                                "close": 548.73, "volume_btc": 1.5, "volume_currency": 823.5,
                                "weighted_price": 548.6}))
    nan = good.replace("1.5", "NaN")
    rows = records.extract_bar_fields(messages(spark, [good, nan, "{'payload': 'x'}"], "BITCOIN_INGESTION")) \
        .orderBy("offset").collect()
    assert rows[0]["timestamp"] == 1460268000 and rows[0]["close"] == 548.73
    assert all(rows[i][c] is None for i in (1, 2) for c in ("timestamp", "open", "close"))


def test_wrap_and_parse_round_trip(spark):
    posts = spark.createDataFrame(
        [(900000000000000001, "u1", None, None, "2018-03-04 10:00:05", 0, None, 1, 'a "b"\nc')],
        "id bigint, author string, fullname string, url string, t string, replies bigint, likes bigint, "
        "retweets bigint, text string").withColumn("ts", F.to_timestamp("t")).drop("t")
    wrapped = records.wrap_post_envelopes(posts, 1700000000.25)
    back = records.parse_post_envelopes(
        wrapped.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                       F.lit("TWEET_INGESTION").alias("topic"), F.lit(0).alias("partition"),
                       F.lit(0).cast("bigint").alias("offset"))).first()
    src = posts.first()
    for c in ("id", "author", "fullname", "url", "ts", "replies", "likes", "retweets", "text"):
        assert back[c] == src[c], c
    assert back["created_at"] == 1700000000.25 and back["schema_version"] == 1


def _lenient(text):
    """A brute-force lenient JSON reader: standard JSON, else a Python literal with NaN allowed."""
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        pass
    try:
        return ast.literal_eval(re.sub(r"\bNaN\b", "float('nan')", text)) if "NaN" not in text else \
            ast.literal_eval(text.replace("NaN", "None"))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_envelope_decoding_matches_a_python_decoder(spark, request, which):
    from marketmood.plans import inputs

    base = request.getfixturevalue(which)
    msgs = inputs.post_messages(spark, base)
    got = {(r["partition"], r["offset"]): (r["id"], r["author"], r["likes"], r["text"])
           for r in records.parse_post_envelopes(msgs).collect()}
    want = {}
    for r in msgs.select("partition", "offset", F.col("value").cast("string").alias("v")).collect():
        env = _lenient(r["v"]) if r["v"] is not None else None
        if not isinstance(env, dict) or not isinstance(env.get("payload"), str):
            continue
        body = _lenient(env["payload"])
        if not isinstance(body, dict):
            continue
        want[(r["partition"], r["offset"])] = (_int(body.get("id")), body.get("user"), _int(body.get("likes")),
                                              body.get("text"))
    assert got == want

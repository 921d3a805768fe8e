"""Raw CSV exports: the scraped post file and the bar export, read and cleaned.

The records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from marketmood.plans.history import pipeline_clean
from marketmood.sources.csv import source_bars_csv, source_posts_csv

POSTS = (
    "﻿id;user;fullname;url;timestamp;replies;likes;retweets;text\r\n"
    "900000000000000001;u1;User 1;;2018-03-04 10:00:05+00;0;2;1;good day for #coin\r\n"
    '900000000000000003;u2;User 2;nan;2018-03-04 12:00:00+02;1;12.0;0;"first; second\r\n\r\nthird ""quoted"" line"\r\n'
    "id;user;fullname;url;timestamp;replies;likes;retweets;text\r\n"
    "1119660269885194751;u3;Ünïcode 🙌;https://p.example/1;2015-12-31 23:59:59+00;x;3;0;before the study\r\n"
    "5;u4;U4;;not a time;0;0;0;bad time\r\n"
)
BARS = (
    "Timestamp,Open,High,Low,Close,Volume_(BTC),Volume_(Currency),Weighted_Price\n"
    "1520157600,100.0,102.0,99.0,101.0,2.0,201.0,100.5\n"
    "1520157660,NaN,NaN,NaN,NaN,NaN,NaN,NaN\n"
    "1520157720,101.0,103.0,100.0,102.0,1.0,102.0,102.0\n"
)


def write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return folder


def test_raw_posts_keep_multiline_text_and_header_rows(spark):
    rows = source_posts_csv(spark, write(POSTS, "posts.csv")).collect()
    assert len(rows) == 5
    by_id = {r["id"]: r for r in rows}
    # CRLF inside quoted text is read back as LF.
    assert by_id["900000000000000003"]["text"] == 'first; second\n\nthird "quoted" line'
    assert by_id["900000000000000001"]["url"] is None
    assert "id" in by_id and by_id["id"]["user"] == "user"


def test_raw_bars_keep_nan_for_gaps(spark):
    rows = sorted(source_bars_csv(spark, write(BARS, "bars.csv")).collect())
    assert rows[0]["timestamp"] == 1520157600 and rows[0]["weighted_price"] == 100.5
    assert rows[1]["open"] != rows[1]["open"]


def test_pipeline_cleans_both_exports(spark):
    out = tempfile.mkdtemp(prefix="clean-") + "/out"
    result = pipeline_clean(spark, write(POSTS, "posts.csv"), write(BARS, "bars.csv"), out)
    posts = sorted(tuple(r) for r in result["posts"].collect())
    assert [p[0] for p in posts] == [900000000000000001, 900000000000000003]
    assert posts[1][4] == dt.datetime(2018, 3, 4, 10, 0) and posts[1][6] == 12 and posts[1][3] is None
    bars = sorted(tuple(r) for r in result["bars"].collect())
    assert [b[0] for b in bars] == [dt.datetime(2018, 3, 4, 10, 0), dt.datetime(2018, 3, 4, 10, 2)]

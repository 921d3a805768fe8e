"""Typing rules for scraped text: numbers, times, NaN, headers and the study period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketmood.functions.parsing import decimal_text_to_long, integer_text_to_long, parse_time_text
from marketmood.operators import cleaning, records


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_counters_truncate_and_ids_stay_exact(spark):
    got = one_col(spark, ["12.0", "2.7", "x", None, "-2.7", "900000000000000001", "1.0716e+18",
                          "1119660269885194751", " 12", "99999999999999999999", ""], decimal_text_to_long)
    assert got == [12, 2, None, None, -2, 900000000000000001, 1071600000000000000,
                   1119660269885194751, None, None, None]


def test_integer_text(spark):
    assert one_col(spark, ["12", "+5", "-3", "12.0", "1e3", "", None], integer_text_to_long) == \
        [12, 5, -3, None, None, None, None]


def test_time_forms_to_utc(spark):
    texts = ["2018-03-04 12:00:00+02", "2018-03-04 12:00:00", "2018-03-04T12:00:00Z", "2016-03-03 17:20:02-05",
             "2016-03-03 17:20:02+05:30", "1520157600", "2018-02-30 12:00:00+00", "0000-00-00 00:00:00+00",
             "n/a", "timestamp", None, "2018-03-04 12:00", "2018-03-04 12:00:00 +02"]
    got = one_col(spark, texts, parse_time_text)
    want = [dt.datetime(2018, 3, 4, 10), dt.datetime(2018, 3, 4, 12), dt.datetime(2018, 3, 4, 12),
            dt.datetime(2016, 3, 3, 22, 20, 2), dt.datetime(2016, 3, 3, 11, 50, 2), dt.datetime(2018, 3, 4, 10),
            None, None, None, None, None, None, None]
    assert got == want


def test_header_records_and_nan_url(spark):
    rows = [("id", "user", None, None, "timestamp", "replies", "likes", "retweets", "text"),
            (None, "user", None, None, None, None, None, None, None),
            ("1", "u1", "U 1", "nan", "2018-03-04 10:00:05+00", "0", "12.0", "x", "good day")]
    raw = spark.createDataFrame(rows, "id string, user string, fullname string, url string, timestamp string, "
                                      "replies string, likes string, retweets string, text string")
    assert raw.transform(cleaning.skip_header_rows).count() == 2
    typed = cleaning.coerce_posts(raw).collect()
    assert typed[2]["url"] is None and typed[2]["likes"] == 12 and typed[2]["retweets"] is None
    assert typed[0]["id"] is None and typed[0]["ts"] is None


def test_study_period_edges(spark):
    df = spark.createDataFrame([("2016-01-01 00:00:00",), ("2019-03-28 23:59:59",), ("2019-03-29 00:00:00",),
                                ("2015-12-31 23:59:59",)], "t string").select(F.to_timestamp("t").alias("ts"))
    kept = [r.ts for r in cleaning.filter_date_range(df).collect()]
    assert kept == [dt.datetime(2016, 1, 1), dt.datetime(2019, 3, 28, 23, 59, 59)]


def test_half_year_labels(spark):
    df = spark.createDataFrame([("2018-06-30 23:59:59",), ("2018-07-01 00:00:00",)], "t string") \
        .select(F.to_timestamp("t").alias("ts"))
    assert [r[0] for r in df.select(cleaning.half_year_label(F.col("ts"))).collect()] == ["2018-1", "2018-3"]


def test_nan_bars_are_missing(spark):
    nan = float("nan")
    raw = spark.createDataFrame([(1520157600, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
                                 (1520157660, nan, nan, nan, nan, nan, nan, nan),
                                 (1520157720, 3.0, 3.0, 3.0, 3.0, nan, 3.0, 3.0)],
                                "timestamp bigint, open double, high double, low double, close double, "
                                "volume_btc double, volume_currency double, weighted_price double")
    bars = cleaning.coerce_bars(raw)
    assert bars.agg(F.avg("open")).first()[0] == 2.0
    assert cleaning.incomplete_rows(bars).count() == 2
    assert cleaning.skip_gap_bars(bars).count() == 2
    share = cleaning.incomplete_share(bars).first()
    assert (share.total_rows, share.incomplete_rows, share.complete_rows) == (3, 2, 1)


def test_compact_lines(spark):
    lines = spark.createDataFrame([("1;u1;1520157600;3;a;b",), ("1;u1",), ("",), ("x;u2;1551398400.0;x;t",)], "value string")
    got = [tuple(r) for r in records.parse_post_lines(lines).collect()]
    assert got[0] == (1, "u1", dt.datetime(2018, 3, 4, 10), 3, "a;b")
    assert got[1] == (1, "u1", None, None, None)
    assert got[2] == (None, None, None, None, None)
    assert got[3] == (None, "u2", dt.datetime(2019, 3, 1), None, "t")

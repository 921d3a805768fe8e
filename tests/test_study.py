"""Lead and lag of sentiment against price, and the fill of topic partitions, against plain versions in Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import correlation

from marketmood.operators import records
from marketmood.plans import study

DAY = dt.datetime(2018, 1, 1)


def plain_changes(bars):
    closes = {}
    for ts, close in sorted(bars):
        closes[ts.date()] = close
    days = [min(closes) + dt.timedelta(i) for i in range((max(closes) - min(closes)).days + 1)]
    prices, known = [], None
    for day in days:
        known = closes.get(day, known)
        prices.append(known)
    return {day: b / a - 1 for day, a, b in zip(days[1:], prices, prices[1:]) if a}


def test_lags_equal_a_plain_version(spark):
    rng = random.Random(6)
    bars = [(DAY + dt.timedelta(hours=rng.randrange(24 * 60)), rng.choice([0.0, 90.0, 100.0, 120.0])) for _ in range(70)]
    posts = [(DAY + dt.timedelta(hours=rng.randrange(-200, 24 * 60)), rng.choice([None, -0.5, 0.0, 0.25, 1.0])) for _ in range(90)]
    bars = list({ts: (ts, close) for ts, close in bars}.values())
    polarities = defaultdict(list)
    for ts, polarity in posts:
        if polarity is not None:
            polarities[ts.date()].append(polarity)
    change = plain_changes(bars)
    got = {r.lag: r for r in study.lagged_correlation(
        study.daily_sentiment(spark.createDataFrame([*posts, (None, 1.0)], "ts timestamp, sentiment_polarity double")),
        study.daily_price_change(spark.createDataFrame(bars + bars[:9], "ts timestamp, close double"))).collect()}
    assert sorted(got) == list(range(-7, 8))
    for lag, row in got.items():
        pairs = [(sum(p) / len(p), change[day + dt.timedelta(lag)]) for day, p in polarities.items() if day + dt.timedelta(lag) in change]
        assert row.n == len(pairs) and math.isclose(row["corr"], correlation(*zip(*pairs)), abs_tol=1e-9)


def test_every_lag_has_a_row_without_data(spark, odd):
    none = study.lagged_correlation(spark.createDataFrame([], "day date, sentiment double"),
                                    study.daily_price_change(spark.createDataFrame([], "ts timestamp, close double")))
    assert [tuple(r) for r in none.orderBy("lag").collect()] == [(lag, 0, None) for lag in range(-7, 8)]
    assert study.sentiment_price_lag(spark, odd).count() == 15


def test_fill_counts_gaps_and_redeliveries(spark):
    values = [b'{"payload": "{}"}', b'{"payload": "{}"}', b"{'id': 1}", b"ping", None, None]
    rows = [(b"k" if v else None, v, "t", 0, 10 + 2 * i, DAY + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    rows += [(None, b"ping", "t", 1, 5, DAY), (b"", b"ping", "t", 1, 6, DAY)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = sorted(map(tuple, records.topic_fill(df).collect()))
    assert got == [("t", 0, 6, DAY, DAY + dt.timedelta(seconds=5), 10, 20, 5, 2, 2, 1, 3), ("t", 1, 2, DAY, DAY, 5, 6, 0, 0, 0, 0, 2)]

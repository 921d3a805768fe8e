"""Prices after posts, changes by word and daily forecasts, against plain versions in Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from marketmood.operators.prices import price_after
from marketmood.plans import study

START = dt.datetime(2018, 1, 1)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def plain_price_after(ts, bars):
    def at(moment):
        return max((b for b in bars if b[0] + MINUTE <= moment), default=None)
    now = at(ts)
    later = at(ts + DAY) if bars and ts + DAY <= max(bars)[0] + MINUTE else None
    change = later[1] / now[1] - 1 if now and later and now[1] else None
    return (*(now or (None, None)), later and later[1], change)


def test_every_post_meets_the_last_known_price(spark):
    rng = random.Random(3)
    bars = {START + MINUTE * rng.randrange(6000): rng.choice([0.0, 90.0, 100.0, 120.0]) for _ in range(60)}
    bars = [*bars.items(), (START + 12000 * MINUTE, 80.0)]  # a gap of days
    moments = [START + dt.timedelta(seconds=rng.randrange(-200_000, 1_000_000)) for _ in range(300)]
    moments += [b[0] + d for b in bars for d in (MINUTE, MINUTE - dt.timedelta(seconds=1), MINUTE - DAY)]
    posts = spark.createDataFrame([*enumerate(moments), *enumerate(moments[:9])], "id long, ts timestamp")
    got = price_after(posts, spark.createDataFrame(bars + bars[:9], "ts timestamp, close double")).collect()
    assert len(got) == len(moments) + 9
    for row in got:
        assert tuple(row)[1:] == (moments[row.id], *plain_price_after(moments[row.id], bars))


def test_posts_without_any_bar_stay(spark):
    posts = spark.createDataFrame([(1, START)], "id long, ts timestamp")
    assert tuple(price_after(posts, spark.createDataFrame([], "ts timestamp, close double")).first()) == (1, START, *[None] * 4)


def test_changes_by_word(spark):
    posts = spark.createDataFrame([("Good good day", 0.5), ("bad day", -0.25), ("!", 0.125), (None, 1.0), ("good", None)],
                                  "text string, change double")
    lexicon = spark.createDataFrame([("good", "term", 0.5), ("day", "negator", -0.5)], "word string, kind string, polarity double")
    got = {tuple(r) for r in study.changes_by_word(posts, lexicon).collect()}
    assert got == {("good", 1, 0.5, -0.0625, 0.5), ("day", 2, 0.125, 0.125, None), ("bad", 1, -0.25, 0.3125, None)}
    assert study.changes_by_word(posts.limit(0), lexicon).count() == 0
    assert study.changes_by_word(posts.limit(1), lexicon).where("other_change is null").count() == 2


def fit(rows, columns):
    """Ridge regression with a free constant, by numpy."""
    x, y = np.array([[r[c] for c in columns] for r in rows]), np.array([r["y"] for r in rows])
    centred = x - x.mean(0)
    weights = np.linalg.solve(centred.T @ centred + 0.01 * np.eye(len(columns)), centred.T @ (y - y.mean()))
    return lambda r: y.mean() + (np.array([r[c] for c in columns]) - x.mean(0)) @ weights


def test_forecasts_learn_from_earlier_days_only(spark):
    rng = random.Random(8)
    days = [(START.date() + i * DAY, rng.choice([None, *[rng.uniform(-1, 1)] * 5]), rng.gauss(0, 0.05) if i % 9 else None)
            for i in range(90)]
    got = {r.day: r for r in study.forecasts(spark.createDataFrame(days, "day date, sentiment double, change double")).collect()}
    assert set(got) == {day for day, _, change in days if change is not None}
    seen = []
    for (_, sentiment, before), (day, _, change) in zip(days, days[1:]):
        if change is None:
            continue
        row, inputs = got[day], {"s": sentiment, "c": before, "y": change}
        assert row.training_days == len(seen)
        usable = sentiment is not None and before is not None
        if usable and len(seen) >= 30:
            assert math.isclose(row.with_sentiment, fit(seen, ["s", "c"])(inputs), abs_tol=1e-9)
            assert math.isclose(row.price_only, fit(seen, ["c"])(inputs), abs_tol=1e-9)
        else:
            assert row.with_sentiment is None and row.price_only is None
        if usable:
            seen.append(inputs)
    assert len(seen) > 40

"""Event-time window aggregates over posts, lines and bars.

Windows are half-open ``[start, end)``, aligned to the epoch, in UTC.  Every
function works on batch and streaming frames; pass ``delay`` to bound
lateness with a watermark when the input is a stream.  Aggregates are
declarative, so Spark combines them map-side before the shuffle by window,
which keeps hot windows (a burst of posts) cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.schemas import BAR_VALUES


def window_columns() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def windowed_agg(
    df: DataFrame,
    aggs: Sequence[Column],
    time_col: str = "ts",
    width: str = "5 minutes",
    slide: str | None = None,
    delay: str | None = None,
    keys: Sequence[str] = (),
    keep_window: bool = False,
) -> DataFrame:
    """Groups rows with a non-null time into windows (and ``keys``) and applies ``aggs``.

    Output columns: ``window_start``, ``window_end``, the keys, then the aggregates.
    ``keep_window`` puts ``window`` first: it alone carries the watermark, which a
    join of two streams needs to drop its state.
    """
    src = df.where(F.col(time_col).isNotNull())
    if delay:
        src = src.withWatermark(time_col, delay)
    win = F.window(time_col, width, slide) if slide else F.window(time_col, width)
    out = src.groupBy(win.alias("window"), *keys).agg(*aggs)
    return out.select(*["window"] * keep_window, *window_columns(), *keys, *[c for c in out.columns if c not in ("window", *keys)])


def tumbling_engagement(posts: DataFrame, width: str = "5 minutes", delay: str | None = None) -> DataFrame:
    """``total_likes`` (sum, nulls ignored) and ``total_tweets`` (rows) per window."""
    return windowed_agg(
        posts,
        [F.sum("likes").alias("total_likes"), F.count(F.lit(1)).alias("total_tweets")],
        width=width, delay=delay,
    )


def tumbling_by_key(posts: DataFrame, key: str = "likes", width: str = "5 minutes", delay: str | None = None) -> DataFrame:
    """Per window and ``key`` value: ``total_likes`` and ``tweet_count`` (rows with an id)."""
    return windowed_agg(
        posts,
        [F.sum("likes").alias("total_likes"), F.count("id").alias("tweet_count")],
        width=width, delay=delay, keys=[key],
    )


def tumbling_sentiment(scored: DataFrame, width: str = "5 minutes", delay: str | None = None) -> DataFrame:
    """``total_likes``, ``total_tweets`` and ``sentiment`` (mean polarity) per window."""
    return windowed_agg(
        scored,
        [
            F.sum("likes").alias("total_likes"),
            F.count(F.lit(1)).alias("total_tweets"),
            F.avg("sentiment_polarity").alias("sentiment"),
        ],
        width=width, delay=delay,
    )


def tumbling_price(bars: DataFrame, width: str = "5 minutes", delay: str | None = None) -> DataFrame:
    """Plain means of the seven bar values (``average_*``) and ``total_records`` per window."""
    return windowed_agg(
        bars,
        [F.avg(c).alias(f"average_{c}") for c in BAR_VALUES] + [F.count(F.lit(1)).alias("total_records")],
        width=width, delay=delay,
    )


def _suffix(width: str) -> str:
    n, unit = width.split()
    if unit.startswith("hour"):
        return "_1hour" if n == "1" else f"_{n}hour"
    return f"_{n}min"


def sliding_engagement(
    posts: DataFrame, width: str = "30 minutes", slide: str = "5 minutes", delay: str | None = None,
    count_col: str | None = "id",
) -> DataFrame:
    """Likes and posts over ``width`` windows every ``slide``; columns end in the width (``_30min``).

    ``count_col`` names the column whose non-null values are counted as posts
    (``id``); ``None`` counts rows.
    """
    sfx = _suffix(width)
    counted = F.count(count_col) if count_col else F.count(F.lit(1))
    return windowed_agg(
        posts,
        [F.sum("likes").alias(f"total_likes{sfx}"), counted.alias(f"total_tweets{sfx}")],
        width=width, slide=slide, delay=delay,
    )


RESOLUTIONS = ("5 minutes", "30 minutes", "1 hour")

_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _micros(width: str) -> int:
    n, unit = width.split()
    return int(n) * _UNIT_MICROS[unit.rstrip("s")]


def tumbling_start(ts: str, width: str):
    """Start of the epoch-aligned, half-open tumbling window of ``width`` holding ``ts`` (as ``window`` does)."""
    w = _micros(width)
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(w)))


def union_resolutions(posts: DataFrame, widths: Sequence[str] = RESOLUTIONS, delay: str | None = None) -> DataFrame:
    """``tumbling_engagement`` at each width, tagged in ``bucket`` (UNION ALL of the widths).

    On batch input each row is tagged with its window at every width and one
    aggregation computes all of them, so the input is read and parsed once.
    On a stream (``delay`` given) the widths are separate aggregates unioned
    under one watermark on the shared input.
    """
    if delay:
        posts = posts.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
        parts = [tumbling_engagement(posts, width=w).withColumn("bucket", F.lit(w)) for w in widths]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("bucket", "window_start", "window_end", "total_likes", "total_tweets")
    tagged = F.explode(F.array(*[
        F.struct(F.lit(w).alias("bucket"), tumbling_start("ts", w).alias("start"), F.lit(_micros(w)).alias("len"))
        for w in widths
    ]))
    rows = posts.where(F.col("ts").isNotNull()).select(tagged.alias("_t"), "likes")
    out = rows.groupBy(F.col("_t.bucket").alias("bucket"), F.col("_t.start").alias("window_start"),
                       F.col("_t.len").alias("_len")).agg(
        F.sum("likes").alias("total_likes"), F.count(F.lit(1)).alias("total_tweets")
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.col("_len")).alias("window_end")
    return out.select("bucket", "window_start", end, "total_likes", "total_tweets")


def newest_windows(agg: DataFrame, n: int = 576) -> DataFrame:
    """The ``n`` rows with the greatest ``window_start`` (576 five-minute windows are 48 hours)."""
    return agg.orderBy(F.col("window_start").desc()).limit(n)


def latest_window_per_resolution(agg: DataFrame, limit: int = 2) -> DataFrame:
    """The newest window of each ``bucket``, then the ``limit`` newest of those.

    Ties on ``window_start`` go to the bucket that sorts first as text.
    """
    cols = [c for c in agg.columns if c != "bucket"]
    newest = agg.groupBy("bucket").agg(F.max_by(F.struct(*cols), "window_start").alias("_w"))
    newest = newest.select("bucket", *[F.col("_w")[c].alias(c) for c in cols])
    return newest.orderBy(F.col("window_start").desc(), F.col("bucket").asc()).limit(limit)


def running_mean_by_key(readings: DataFrame, key: str, value: str) -> DataFrame:
    """Unwindowed running mean per key: ``n`` non-null values and ``mean_value``."""
    return readings.groupBy(key).agg(F.count(value).alias("n"), F.avg(value).alias("mean_value"))

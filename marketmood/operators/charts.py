"""Dashboard queries: sentiment against price, price bars, newest and hottest posts.

Windowed series are aggregated on each side first and joined afterwards, so
the join sees one row per window and side, whatever the input volume.  Both
sides are grouped on the same ``window_start`` column, letting the join reuse
the aggregation's hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.sentiment import sentiment_label
from marketmood.operators.stats import pair_count, pearson


def _bucketed(df: DataFrame, width: str, time_col: str = "ts") -> DataFrame:
    w = F.window(time_col, width)
    return df.where(F.col(time_col).isNotNull()) \
        .withColumn("window_start", w.start).withColumn("window_end", w.end)


def hourly_sentiment_price(scored: DataFrame, bars: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per window holding both posts and bars: posts, likes, mean polarity and mean close."""
    p = _bucketed(scored, width).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.sum("likes").alias("total_likes"),
        F.avg("sentiment_polarity").alias("sentiment"),
    )
    b = _bucketed(bars, width).groupBy("window_start").agg(F.avg("close").alias("average_close"))
    return p.join(b, "window_start", "inner").select(
        "window_start", "total_tweets", "total_likes", "sentiment", "average_close"
    )


def sentiment_price_series(scored: DataFrame, bars: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Mean sentiment and mean price per window holding both a post and a bar."""
    p = _bucketed(scored, width).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.avg("sentiment_polarity").alias("sentiment"),
    )
    b = _bucketed(bars, width).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("close").alias("average_close"),
        F.avg("weighted_price").alias("average_weighted_price"),
    )
    return p.join(b, ["window_start", "window_end"], "inner").select(
        "window_start", "window_end", "total_tweets", "sentiment",
        "total_records", "average_close", "average_weighted_price",
    )


def sentiment_price_corr(series: DataFrame, span: str = "1 day") -> DataFrame:
    """Correlation of ``sentiment`` with ``average_close`` per span of the series."""
    s, c = F.col("sentiment"), F.col("average_close")
    w = F.window("window_start", span)
    return series.groupBy(w.alias("span")).agg(
        pair_count(s, c).alias("n"), pearson(s, c).alias("corr")
    ).select(
        F.col("span.start").alias("span_start"), F.col("span.end").alias("span_end"), "n", "corr"
    )


def label_sentiment(scored: DataFrame) -> DataFrame:
    """Adds ``label``: positive, negative or neutral by the sign of the polarity."""
    return scored.withColumn("label", sentiment_label(F.col("sentiment_polarity")))


def sentiment_label_share(labelled: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per window: posts labelled positive, negative, neutral, and unscored (null label)."""
    lab = F.col("label")
    return _bucketed(labelled, width).groupBy("window_start").agg(
        F.count_if(lab == "positive").alias("positive"),
        F.count_if(lab == "negative").alias("negative"),
        F.count_if(lab == "neutral").alias("neutral"),
        F.count_if(lab.isNull()).alias("unscored"),
    )


def price_development(bars: DataFrame, width: str = "1 hour") -> DataFrame:
    """Minute bars rolled up to coarser bars for the price chart.

    Input: ``ts``, the seven values, and ``broker_ts``, ``partition``,
    ``offset`` to choose one record when several carry the same ``ts`` (the
    latest broker time wins).  ``open`` is the earliest non-null open,
    ``close`` the latest non-null close; volumes are summed and
    ``weighted_price`` is their ratio.
    """
    values = ["open", "high", "low", "close", "volume_btc", "volume_currency"]
    one = bars.where(F.col("ts").isNotNull()).groupBy("ts").agg(
        F.max_by(F.struct(*values), F.struct("broker_ts", "partition", "offset")).alias("b")
    ).select("ts", *[F.col("b")[c].alias(c) for c in values])
    ts = F.col("ts")
    out = _bucketed(one, width).groupBy("window_start", "window_end").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), ts)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), ts)).alias("close"),
        F.sum("volume_btc").alias("volume_btc"),
        F.sum("volume_currency").alias("volume_currency"),
        F.count(F.lit(1)).alias("bars"),
    )
    return out.select(
        "window_start", "window_end", "open", "high", "low", "close", "volume_btc", "volume_currency",
        F.try_divide(F.col("volume_currency"), F.col("volume_btc")).alias("weighted_price"), "bars",
    )


def latest_per_post(posts: DataFrame, cols: list[str], also_by: Sequence[str] = ()) -> DataFrame:
    """One row per non-null ``id``: its record with the greatest ``created_at``.

    A null ``created_at`` counts as least; ties go to the greatest
    ``partition``, then ``offset``.  The result does not depend on the order
    in which records arrive or on repeats.  ``also_by`` names columns that
    depend on ``id`` and by which the rows already lie together.
    """
    order = F.struct("created_at", "partition", "offset")
    keys = [*also_by, "id"]
    keep = [c for c in cols if c not in keys]
    latest = posts.where(F.col("id").isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct(*keep), order).alias("r")
    )
    return latest.select(*keys, *[F.col("r")[c].alias(c) for c in keep])


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit, never over the input.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


Details = Callable[[DataFrame], DataFrame]


def _with_details(top: DataFrame, posts: DataFrame, cols: list[str], details: Details | None) -> DataFrame:
    """Adds ``cols`` of the k chosen records, found by their ``(partition, offset)``.

    Ranking runs on narrow numeric columns, so the shuffle of every post by
    id never carries text; only the k winners' keys are broadcast (a size
    bounded by k) to fetch their text.  ``details`` may fetch them from the
    raw records instead of ``posts``, so that only those records are decoded.
    """
    # The ranking is at most k rows: fetch it once, so the aggregation over all
    # posts runs once and both joins below use the same k rows.
    top = top.sparkSession.createDataFrame(top.collect(), top.schema)
    keys = top.select("partition", "offset")
    found = details(keys) if details else posts.join(F.broadcast(keys), ["partition", "offset"])
    return top.join(F.broadcast(found.select("partition", "offset", *cols)), ["partition", "offset"])


def engagement(likes: Column, replies: Column, retweets: Column) -> Column:
    """Likes plus replies plus retweets, a missing counter counting as 0."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(likes, zero) + F.coalesce(replies, zero) + F.coalesce(retweets, zero)


def _order(kind: str) -> list[Column]:
    """What ranks posts first: the newest (``recent``) or those with most engagement (``hottest``)."""
    if kind == "recent":
        return [F.col("created_at").desc(), F.col("id").desc()]
    return [engagement(F.col("likes"), F.col("replies"), F.col("retweets")).desc(), F.col("id").asc()]


def leaders_per_bucket(posts: DataFrame, kind: str, k: int = 10) -> DataFrame:
    """The first ``k`` posts of every ``bucket``; together they hold the first ``k`` of all posts."""
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*_order(kind)))
    return posts.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def recent_posts(posts: DataFrame, k: int = 10, details: Details | None = None) -> DataFrame:
    """The ``k`` most recently ingested posts (greatest ``created_at``), one row per id."""
    narrow = ["id", "ts", "created_at", "partition", "offset"]
    latest = latest_per_post(posts.where(F.col("created_at").isNotNull()), narrow)
    top = _ranked(latest, _order("recent"), k)
    return _with_details(top, posts, ["author", "text"], details) \
        .select("rank", "id", "author", "ts", "created_at", "text").orderBy("rank")


def hottest_posts(posts: DataFrame, k: int = 10, details: Details | None = None) -> DataFrame:
    """The ``k`` posts with most engagement, each id once with its newest counters."""
    narrow = ["id", "likes", "replies", "retweets", "created_at", "partition", "offset"]
    latest = latest_per_post(posts, narrow).withColumn(
        "engagement", engagement(F.col("likes"), F.col("replies"), F.col("retweets"))
    )
    top = _ranked(latest, _order("hottest"), k)
    return _with_details(top, posts, ["author", "text"], details) \
        .select("rank", "id", "author", "text", "likes", "replies", "retweets", "engagement").orderBy("rank")


def latest_post_counters(posts: DataFrame) -> DataFrame:
    """The current row per post id: author, ts, counters and created_at of its newest record."""
    cols = ["id", "author", "ts", "likes", "replies", "retweets", "created_at", "partition", "offset"]
    return latest_per_post(posts, cols).select("id", "author", "ts", "likes", "replies", "retweets", "created_at")

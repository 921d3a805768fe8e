"""Daily sentiment against daily price: which of them moves first?

A day's sentiment is the mean polarity of its posts.  A day's price is the close of
the latest bar up to the day's end, so a day without bars keeps the price before it; its
change is relative to the previous day.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmood.functions.sentiment import add_sentiment_scores, tokens
from marketmood.operators.prices import price_after
from marketmood.operators.stats import pair_count, pearson
from marketmood.plans import inputs
from marketmood.plans.history import kept_bars, kept_posts, publish_clean_history
from marketmood.schemas import BAR_AGGREGATE_TOPIC, BAR_TOPIC, POST_AGGREGATE_TOPIC, POST_TOPIC
from marketmood.session import kept_once, work_dir
from marketmood.sinks.files import read_clean_csv
from marketmood.sources.topics import source_topic
from marketmood.streaming.jobs import published_windows, run_window_metrics

log = logging.getLogger(__name__)


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """``day`` and mean ``sentiment`` of the days that hold a scored post."""
    return scored.where("ts is not null and sentiment_polarity is not null") \
        .groupBy(F.to_date("ts").alias("day")).agg(F.avg("sentiment_polarity").alias("sentiment"))


def daily_price_change(bars: DataFrame) -> DataFrame:
    """``day``, ``price`` and ``change`` of every day from the first bar's to the last one's.

    ``change`` is null on the first day and after a price of 0.  The window runs over one row per day.
    """
    closes = bars.where("ts is not null").groupBy(F.to_date("ts").alias("day")).agg(F.max_by("close", "ts").alias("close"))
    days = closes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null") \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    in_order = Window.orderBy("day")
    priced = days.join(closes, "day", "left").withColumn("price", F.last("close", ignorenulls=True).over(in_order))
    change = F.try_divide("price", F.lag("price").over(in_order)) - 1
    return priced.select("day", "price", change.alias("change"))


def lagged_correlation(sentiment: DataFrame, change: DataFrame, lags: int = 7) -> DataFrame:
    """Correlation of a day's sentiment with the change ``lag`` days later, for every lag from ``-lags`` to ``lags``."""
    lag = F.explode(F.sequence(F.lit(-lags), F.lit(lags))).alias("lag")
    pairs = sentiment.select("sentiment", "day", lag).withColumn("day", F.date_add("day", F.col("lag"))) \
        .join(change.select("day", "change"), "day")
    x, y = F.col("sentiment"), F.col("change")
    found = pairs.groupBy("lag").agg(pair_count(x, y).alias("n"), pearson(x, y).alias("corr"))
    every = sentiment.sparkSession.range(-lags, lags + 1).select(F.col("id").cast("int").alias("lag"))
    return every.join(found, "lag", "left").select("lag", F.coalesce("n", F.lit(0)).alias("n"), "corr")


def sentiment_price_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does sentiment lead the price or follow it?  A positive lag has sentiment first."""
    posts = add_sentiment_scores(kept_posts(spark, base_dir).select("ts", "text"), inputs.lexicon(spark, base_dir))
    return lagged_correlation(daily_sentiment(posts), daily_price_change(kept_bars(spark, base_dir)))


def forecasts(days: DataFrame, least_days: int = 30, penalty: float = 0.01) -> DataFrame:
    """Each day's change forecast from the day before, with its sentiment and without, learned only from earlier days.

    ``days`` has ``day``, ``sentiment`` and ``change``, a row for every day without gaps.  The weights
    minimize the squared errors plus ``penalty`` times the squared weights.  They follow from running
    sums over the days, so every day's fit is exact and costs one row.
    """
    in_order = Window.orderBy("day")
    x, z, y = F.col("x"), F.col("z"), F.col("change")
    known = x.isNotNull() & z.isNotNull()
    paired = days.withColumns({"x": F.lag("sentiment").over(in_order), "z": F.lag("change").over(in_order)})
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda value: F.coalesce(F.sum(F.when(known & y.isNotNull(), value)).over(earlier), F.lit(0.0))
    sums = {"n": F.lit(1), "sx": x, "sz": z, "sy": y, "sxx": x * x, "sxz": x * z, "szz": z * z, "sxy": x * y, "szy": z * y}
    fitted = paired.withColumns({name: total(value) for name, value in sums.items()})
    n = F.col("n")
    spread = lambda both, a, b: F.col(both) - F.try_divide(F.col(a) * F.col(b), n)
    fitted = fitted.withColumns({"xx": spread("sxx", "sx", "sx") + penalty, "zz": spread("szz", "sz", "sz") + penalty,
                                 "xz": spread("sxz", "sx", "sz"), "xy": spread("sxy", "sx", "sy"), "zy": spread("szy", "sz", "sy")})
    mean = lambda name: F.try_divide(F.col(name), n)
    both = mean("sy") + F.try_divide(
        F.expr("xy * zz - zy * xz") * (x - mean("sx")) + F.expr("zy * xx - xy * xz") * (z - mean("sz")), F.expr("xx * zz - xz * xz"))
    alone = mean("sy") + F.try_divide("zy", "zz") * (z - mean("sz"))
    usable = known & (n >= least_days)
    return fitted.where("change is not null").select(
        "day", "change", n.cast("long").alias("training_days"), F.when(usable, both).alias("with_sentiment"),
        F.when(usable, alone).alias("price_only"))


def forecast_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does yesterday's sentiment help to forecast today's price change?  The log tells both mean squared errors."""
    posts = add_sentiment_scores(kept_posts(spark, base_dir).select("ts", "text"), inputs.lexicon(spark, base_dir))
    changes = daily_price_change(kept_bars(spark, base_dir))
    found = kept_once(forecasts(changes.join(daily_sentiment(posts), "day", "left")))
    error = lambda name: F.avg(F.pow(F.col(name) - F.col("change"), 2)).alias(name)
    log.info("forecast_price_change: mean squared errors %s", found.agg(error("with_sentiment"), error("price_only")).first())
    return found


def price_after_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept post with the last price known when it appeared and the change over the next day."""
    return price_after(kept_posts(spark, base_dir).select("id", "author", "ts"), kept_bars(spark, base_dir))


def changes_by_word(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For every word of posts with ``text`` and ``change``: mean change after posts with the word and without it.

    All posts are counted under a null word in the same pass.
    """
    words = F.explode(F.array_append(F.array_distinct(tokens(F.col("text"))), F.lit(None).cast("string"))).alias("word")
    counted = kept_once(posts.where("text is not null and change is not null").select(words, "change")
                        .groupBy("word").agg(F.count(F.lit(1)).alias("posts"), F.sum("change").alias("total")))
    everything = counted.where("word is null").first()
    all_posts, all_change = (everything.posts, everything.total) if everything else (0, 0.0)
    others = F.try_divide(F.lit(all_change) - F.col("total"), F.lit(all_posts) - F.col("posts"))
    terms = lexicon.where("kind = 'term'").groupBy("word").agg(F.min("polarity").alias("polarity"))
    return counted.where("word is not null").join(terms, "word", "left").select(
        "word", "posts", F.try_divide("total", "posts").alias("mean_change"), others.alias("other_change"), "polarity")


def words_before_price_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do words that the lexicon calls positive come before rising prices?"""
    posts = price_after(kept_posts(spark, base_dir).select("ts", "text"), kept_bars(spark, base_dir))
    return changes_by_word(posts, inputs.lexicon(spark, base_dir))


def replay_history_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole study: clean and publish both histories, score them as streams, chart sentiment and price per day.

    The streams publish all days again with every micro-batch, so a record counts however late it
    comes.  Raises an error unless the days add up to the cleaned rows.
    """
    base = work_dir(spark, "replay_history_study")
    topics = publish_clean_history(spark, base_dir, base)
    posts, bars = (source_topic(spark, topic, path=topics) for topic in (POST_TOPIC, BAR_TOPIC))
    run_window_metrics(posts, bars, inputs.lexicon(spark, base_dir), f"{base}/metrics", "1 day", "complete")
    windows = published_windows(spark, f"{base}/metrics").withColumn("day", F.to_date("window_start"))
    of_posts = windows.where(F.col("topic") == POST_AGGREGATE_TOPIC).select(
        "day", F.col("records").alias("posts"), "total_likes", "sentiment")
    of_bars = windows.where(F.col("topic") == BAR_AGGREGATE_TOPIC).select("day", F.col("records").alias("bars"), "average_close")
    none = F.lit(0).cast("long")
    days = of_posts.join(of_bars, "day", "full").select(
        "day", F.coalesce("posts", none).alias("posts"), "total_likes", "sentiment", F.coalesce("bars", none).alias("bars"),
        "average_close").checkpoint()
    counted = tuple(days.agg(F.coalesce(F.sum("posts"), none), F.coalesce(F.sum("bars"), none)).first())
    cleaned = tuple(read_clean_csv(spark, f"{base}/clean_{kind}s", kind).count() for kind in ("post", "bar"))
    if counted != cleaned:
        raise ValueError(f"the days hold {counted} posts and bars, the cleaned files {cleaned}")
    return days

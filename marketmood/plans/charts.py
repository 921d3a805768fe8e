"""Dashboard and sentiment jobs over the recorded topics.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import charts, records, windows
from marketmood.operators.sentiment import add_label
from marketmood.plans import inputs


def hourly_sentiment_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour by hour: posts, likes and mean sentiment against the mean closing price.

    The headline question of the study: how did post sentiment and engagement
    move with the price?  Only hours with both posts and bars appear.
    """
    return charts.hourly_sentiment_price(
        inputs.scored_posts(spark, base_dir), inputs.decoded_bars(spark, base_dir), "1 hour"
    )


def sentiment_price_series(spark: SparkSession, base_dir: str, width: str = "5 minutes") -> DataFrame:
    """Mean post sentiment and mean price per five-minute window, for the sentiment-price chart."""
    return charts.sentiment_price_series(
        inputs.scored_posts(spark, base_dir), inputs.decoded_bars(spark, base_dir), width
    )


def sentiment_price_corr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of hourly sentiment with hourly price within each day."""
    return charts.sentiment_price_corr(sentiment_price_series(spark, base_dir, "1 hour"), "1 day")


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decoded post's lexicon polarity and subjectivity."""
    return inputs.scored_posts(spark, base_dir).select(
        "partition", "offset", "id", "text", "sentiment_polarity", "sentiment_subjectivity"
    )


def label_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored post labelled positive, negative or neutral."""
    return add_label(inputs.scored_posts(spark, base_dir)).select(
        "partition", "offset", "sentiment_polarity", "label"
    )


def sentiment_label_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, how many posts were positive, negative, neutral or unscored."""
    return charts.sentiment_label_share(add_label(inputs.scored_posts(spark, base_dir)), "1 hour")


def _post_details(spark: SparkSession, base_dir: str):
    """Fetches chosen records from the raw topic by key, decoding only those records."""
    def fetch(keys: DataFrame) -> DataFrame:
        msgs = inputs.post_messages(spark, base_dir)
        return records.parse_post_envelopes(msgs.join(F.broadcast(keys), ["partition", "offset"]))
    return fetch


def recent_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most recently ingested posts (by envelope creation time)."""
    return charts.recent_posts(inputs.decoded_posts(spark, base_dir), 10, _post_details(spark, base_dir))


def hottest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten posts with most engagement, each counted once with its newest counters."""
    return charts.hottest_posts(inputs.decoded_posts(spark, base_dir), 10, _post_details(spark, base_dir))


def latest_post_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per post id: the newest record's counters win."""
    return charts.latest_post_counters(inputs.decoded_posts(spark, base_dir))


def price_development(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly price bars rolled up from minute bars of both bar topics."""
    msgs = inputs.bar_messages(spark, base_dir).withColumnRenamed("timestamp", "broker_ts")
    keep = ("broker_ts",)
    env = records.parse_bar_envelopes(msgs, keep=keep).drop("created_at", "schema_version")
    flat = records.parse_flat_bars(msgs, keep=keep)
    return charts.price_development(env.unionByName(flat), "1 hour")


def tumbling_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per five-minute window of decoded posts: likes, posts and mean polarity."""
    return windows.tumbling_sentiment(inputs.scored_posts(spark, base_dir), "5 minutes")


def tumbling_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per five-minute window of decoded bars: means of the seven values and the bar count."""
    return windows.tumbling_price(inputs.decoded_bars(spark, base_dir), "5 minutes")


def _flat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.timed_post_lines(spark, base_dir)


def tumbling_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likes and posts per five-minute window of the compact post feed."""
    return windows.tumbling_engagement(_flat_lines(spark, base_dir), "5 minutes")


def engagement_by_like_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per five-minute window and like count: total likes and posts with an id."""
    return windows.tumbling_by_key(_flat_lines(spark, base_dir), "likes", "5 minutes")


def sliding_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likes and posts over thirty-minute windows sliding every five minutes."""
    return windows.sliding_engagement(_flat_lines(spark, base_dir), "30 minutes", "5 minutes")


def union_resolutions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute, thirty-minute and one-hour engagement windows in one tagged result."""
    return windows.union_resolutions(_flat_lines(spark, base_dir))


def newest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest 576 five-minute engagement windows (48 hours)."""
    return windows.newest_windows(tumbling_engagement(spark, base_dir), 576)


def latest_window_per_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest window of each resolution, then the two newest of those."""
    return windows.latest_window_per_resolution(union_resolutions(spark, base_dir), 2)


def running_mean_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean event value per event type over the whole events table."""
    from marketmood.sources.tables import read_table

    return windows.running_mean_by_key(read_table(spark, base_dir, "events"), "event_type", "value") \
        .select("event_type", "n", "mean_value")


"""Shared inputs of the jobs: decoded topics and typed history, read from a base folder.

Each function reads the stored tables below ``base_dir`` and returns the
DataFrame the jobs start from; nothing is materialised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.sentiment import add_sentiment_scores
from marketmood.operators import records
from marketmood.session import work_dir
from marketmood.sources.tables import read_messages, read_table


def post_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, base_dir, "post_messages")


def bar_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, base_dir, "bar_messages")


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon_terms", spread=False)


def decoded_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts decoded from the post topic's envelopes, redeliveries included."""
    return records.parse_post_envelopes(post_messages(spark, base_dir))


def scored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded posts with lexicon sentiment scores.

    Scoring reads the posts twice, for their tokens and for the result, so they are decoded once
    into the shared folder and both read that.
    """
    decoded = f"{work_dir(spark, 'decoded_posts')}/posts"
    decoded_posts(spark, base_dir).write.parquet(decoded)
    return add_sentiment_scores(spark.read.parquet(decoded), lexicon(spark, base_dir))


def decoded_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars decoded from the bar topic's envelopes, redeliveries included."""
    return records.parse_bar_envelopes(bar_messages(spark, base_dir))


def post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact post lines parsed into five typed fields."""
    return records.parse_post_lines(read_table(spark, base_dir, "post_lines"))


def timed_post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_lines(spark, base_dir).where(F.col("ts").isNotNull())
